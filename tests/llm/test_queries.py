"""Every named text query and the pipeline on small made-up tables with odd rows, and on empty ones."""

import os
import random

import corpus_pipeline
import pytest

from keyflow.llm import queries
from keyflow.session import job_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, spans string, score int"
COLUMNS = {
    "personal_data_spans": ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"],
    "secret_spans": ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
    "toxicity_scores": ["doc_id", "held_out", "score", "predicted"],
    "document_languages": ["doc_id", "held_out", "lang_pred", "score"],
    "packed_documents": ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
    "near_duplicate_groups": ["doc_id", "fingerprint", "component_id"],
    "benchmark_passages": ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
    "quality_verdicts": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    "language_model_scores": ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
    "source_divergence": ["lang", "source", "part", "item", "value", "rank"],
    "page_texts": ["page_id", "url", "text", "n_chars"],
}
PASSAGE = "one two three four five six seven eight nine ten eleven"


def write_tables(spark, rows, pages):
    folder = job_dir(spark, "texts")
    labels = [(r[0], 1, int("zork" in (r[1] or ""))) for r in dict.fromkeys(rows) if r[0] % 5]
    for name, data, schema in (("documents", rows, DOCUMENTS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", [("b1", PASSAGE), ("b2", None), ("b3", "")] if rows else [], "item_id string, text string"),
                               ("pages", pages, "page_id long, url string, html string, text int")):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def folders(spark):
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(300)]
    text = lambda more: " ".join(pick.choices(words + more * 300, k=pick.randint(60, 90)))
    rows = [(i, text(["zork"] if i % 8 == 0 else []), pick.choice(["en", "fr", None]), "s", 9, "x", 1) for i in range(120)]
    rows += [(200, None, None, None, None, None, None), (201, "", "en", "s", 0, "", 0), (202, " \n ", "en", None, 3, "", 0),
             (203, f"{text([])} {PASSAGE}", "en", "s", 1, "", 0), (204, f"{text([])} password=hunter2hunter2", "en", "s", 1, "", 0),
             (205, rows[1][1], "en", "s", 1, "", 0), rows[2], rows[2]]
    pages = [(1, "http://a.net/", "<p>Some text of a page</p>", 1), (2, None, None, None), (3, "", "", 0), (3, "", "", 0)]
    return write_tables(spark, rows, pages), write_tables(spark, [], []), rows


needs_vocabulary = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.mark.parametrize("name", [
    pytest.param(name, marks=[needs_vocabulary] if name == "packed_documents" else []) for name in COLUMNS])
def test_query(spark, folders, name):
    full, empty, rows = folders
    query, columns = getattr(queries, name), COLUMNS[name]
    found = query(spark, full)
    assert found.columns[:len(columns)] == columns
    found = found.collect()
    if "doc_id" in columns and name != "packed_documents":
        assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    elif "doc_id" in columns:
        assert {r.doc_id for r in found} == {r[0] for r in rows}
        assert all(r.offset + r.length <= 2048 for r in found)
    assert all(getattr(r, c) is not None for r in found for c in columns if c != "url")
    assert query(spark, empty).count() == 0


@needs_vocabulary
def test_pipeline_stages(spark, folders):
    full, empty, rows = folders
    docs, kept = spark.read.parquet(f"{full}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        folder = job_dir(spark, "stage")
        stage(spark, docs, full).write.parquet(folder)
        docs = spark.read.parquet(folder)
        kept[name] = {r.doc_id: r for r in docs.collect()}
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
    toxic = {r[0] for r in rows if "zork" in (r[1] or "")}
    assert not toxic & set(kept["toxicity"]) and {1, 203, 204, 205} <= set(kept["toxicity"])
    assert len({1, 205} & set(kept["near duplicates"])) == 1
    assert set(kept["near duplicates"]) - set(kept["benchmark leaks"]) == {203}
    assert kept["secrets"][204].text.endswith(" [secret]") and set(kept["secrets"]) == set(kept["benchmark leaks"])
    assert set(kept["packing"]) == set(kept["secrets"])
    assert corpus_pipeline.run(spark, empty).count() == 0
