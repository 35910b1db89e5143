"""Texts handed to tasks in chunks."""

from wattline.llm.batches import annotate


def test_a_text_that_is_kept_is_sent_once(spark, capsys):
    docs = spark.createDataFrame([(1, "é b"), (2, None), (3, "")], "doc_id long, text string")
    found = annotate(docs, "text", "size long", lambda texts, _: [[None if t is None else len(t) for t in texts]], most=1)
    assert sorted(found.collect()) == [(1, "é b", 4), (2, None, None), (3, "", 0)]
    found.explain()
    assert "cast(text" not in capsys.readouterr().out
