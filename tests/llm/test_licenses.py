"""License texts whole, edited, wrapped and absent."""

import random
import re

from wattline.llm import licenses, queries


def test_templates_and_their_edits_are_found(spark):
    random.seed(4)
    rows, want = [(0, None, 0), (1, "", 0), (2, "the license of the software is a notice " * 2000, 0)], {0: [], 1: [], 2: []}
    for name, text in licenses.TEMPLATES.items():
        words = text.split()
        for edits in (0, len(words) // 20):
            own = words[:]
            for _ in range(edits):
                own[random.randrange(len(own))] = "changed"
            body = "Some words before. " * random.randint(0, 40) + "\n * ".join(own) + "\nand after"
            rows.append((len(rows), body, 0))
            want[len(rows) - 1] = [name]
    docs = spark.createDataFrame(rows + rows[3:4], "doc_id int, text string, licenses int")
    for r in licenses.find_licenses(docs).collect():
        assert [x.license for x in r.licenses] == want[r.doc_id], r.text
        for x in r.licenses:
            assert x.coverage >= licenses.COVERAGE and "before." not in r.text[x.start:x.end] and "after" not in r.text[x.start:x.end]
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_documents_with_a_license_line(spark, data_root):
    docs = spark.read.parquet(f"{data_root('sf0.01')}/documents.parquet").collect()
    want = {r.doc_id for r in docs if re.search(r"(?i)licensed under|released under the MIT", r.text)}
    got = {r.doc_id for r in queries.license_spans(spark, data_root("sf0.01")).where("n_licenses > 0").collect()}
    assert len(want) > 20 and got == want
