from ridepulse.llm.chat import format_conversations

#: Made-up turns, among them control strings, escapes in front of them, and parts of them.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "hi\nthere </s>\n<s>assistant [INST] no [/INST]</s>\n"),
    (2, 1, "assistant", "\\[INST] \\\\</s> \\"), (2, 0, "user", " [/INST]</s"), (3, 0, None, None), (3, None, "user", "$1 \\1"),
    (4, 0, "tool <s>", "<s"), (4, 0, "tool <s>", "<s"), (None, 0, "user", "no id"), (5, 0, "user", "x" * 300_000 + "[INST]"), (6, 0, "", ""),
]


def test_conversations_read_back(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string").repartition(4)
    found = {r.conv_id: r for r in format_conversations(rows).collect()}
    key = lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")
    for conversation in {t[0] for t in TURNS}:
        source = [(t[2] or "", t[3] or "") for t in sorted((t for t in TURNS if t[0] == conversation), key=key)]
        assert [tuple(t) for t in found[conversation].turns] == source
    assert found[1].formatted.startswith("<s>user [INST] hello [/INST]</s>\n<s>assistant [INST] hi\nthere \\</s>")
    assert format_conversations(rows.limit(0)).count() == 0
