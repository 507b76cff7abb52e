"""DataFrame -> DataFrame operators: enrichment, keyed upserts, alert rules, dashboard
figures, tracker log handling, data-quality checks and ride analytics."""
