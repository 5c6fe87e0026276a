"""The stages from documents to token ids, over texts made up for the test."""

import base64
import os
import random
import tempfile

import pytest

import corpus_pipeline
from personlink.llm.shared import read_table

STAGES = dict(corpus_pipeline.STAGES)
GOOD, JUNK, COPY = range(100, 300), range(400, 460), 300


def good(number):
    drawn = [f"and{random.Random(f'{number} {k}').randrange(50)}" for k in range(60)]
    return " ".join(["the", "house", "stands", "near", f"river{number}", *drawn])


def junk(number):
    return " ".join(["the***", "$$$"] + [f"buy{random.Random(f'{number} {k}').randrange(60)}!!" for k in range(30)])


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="corpus-")
    texts = [(n, good(n) + "\nSubscribe now", f"site{n % 12}") for n in GOOD]
    texts += [(n, junk(n), "site1") for n in JUNK] + [(COPY, good(100) + " more", "site2"), (1, None, None), (2, "", "site3")]
    rows = [(n, text, "en", source, len(text or "")) for n, text, source in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    labels = [(n, 1, 0) for n in range(100, 200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_take_effect_and_spare_the_rest(spark, folder):
    docs = read_table(spark, folder, "documents")
    judged = STAGES["quality rules"](spark, docs, folder)
    assert {row.doc_id for row in judged.collect()} == {*GOOD, COPY}
    lines = STAGES["line dedup"](spark, judged, folder)
    assert sum("Subscribe now" in row.text for row in lines.collect()) == 1
    assert all(row.n_chars == len(row.text) for row in lines.collect())
    single = STAGES["n-gram Jaccard join"](spark, lines, folder)
    kept = {row.doc_id for row in single.collect()}
    assert len(kept & {100, COPY}) == 1 and kept | {100, COPY} == {*GOOD, COPY}
    mixed = STAGES["mixing sources"](spark, single, folder)
    assert {row.doc_id for row in mixed.collect()} <= kept
    assert judged.columns == lines.columns == single.columns == mixed.columns == docs.columns


def test_tokens_spell_the_mixed_documents(spark, folder):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as ranks:
        spelling = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in ranks if line.strip())}
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows
    for row in rows:
        text = b"".join(spelling[i] for i in row.token_ids).decode()
        assert text.removesuffix("\nSubscribe now").removesuffix(" more") == good(100 if row.doc_id == COPY else row.doc_id)


def test_stages_on_an_empty_table(spark, folder):
    docs = read_table(spark, folder, "documents").limit(0)
    for stage in STAGES.values():
        assert stage(spark, docs, folder).collect() == []
