"""The corpus pipeline as a whole and stage by stage, on a small made-up table with odd rows."""

from array import array

import pytest

import corpus_pipeline
from stridewise.llm.tables import tokenizer_file
from stridewise.session import scratch_path

NOTICE = "this notice stands in every one of the documents"


@pytest.fixture(scope="module")
def folder(spark):
    def text(i: int) -> str:
        # "zork" stands for an insult.
        return " ".join(f"w{(i * 31 + k * k) % 499}" + (" zork" if i % 4 == 0 and k % 9 == 3 else "") for k in range(50))

    rows = [(i, f"{text(i)}\n{NOTICE}", "en", "web", 0, "mine") for i in range(240)]
    rows += [(1000 + i, f"{text(7)} end{i}", None, "web", None, "mine") for i in range(5)]
    rows += [(2000, None, None, None, None, None), (2001, "", "en", "web", 0, None), (None, "a text without an id", "en", "web", 0, None), (2002, "long " * 5000, "en", "web", 0, None)]
    path = scratch_path(spark, "pipeline-test")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _row string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_clean_documents_once(spark, folder):
    from tokenizers import Tokenizer

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages, columns = dict(corpus_pipeline.STAGES), docs.columns
    clean = stages["toxicity"](spark, docs, folder)
    assert clean.columns == columns
    odd = {2000, 2001, 2002, None}
    assert {r.doc_id for r in clean.collect()} == {i for i in range(240) if i % 4} | set(range(1000, 1005)) | odd
    shorter = stages["line_dedup"](spark, clean, folder)
    assert shorter.columns == columns and [r.doc_id for r in shorter.where(f"contains(text, '{NOTICE}')").collect()] == [239]
    single = stages["near_duplicates"](spark, shorter, folder)
    kept = {r.doc_id: r for r in single.collect()}
    assert single.columns == columns and set(kept) == {i for i in range(240) if i % 4} | odd and kept[9]._row == "mine"

    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == set(kept)
    for doc_id in (9, 2000, 2002, None):
        ids = b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece))
        assert ids == array("I", [*library.encode(kept[doc_id].text or "", add_special_tokens=False).ids, 0]).tobytes()
