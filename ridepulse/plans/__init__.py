"""Jobs: each function takes a SparkSession and the folder holding the deployment's tables
and returns the job's result as a DataFrame.  Jobs that persist output write under the
session's shared checkpoint folder and return what they wrote."""
