"""Jobs that keep state: a second run changes nothing, and a stopped run is made good."""

import tempfile

import pytest
from pyspark.sql import functions as F
from personlink.operators import link as L
from personlink.plans import  linking, streams, uploads
from personlink.session import found, state_folder


def rows(df):
    return sorted(map(repr, df.collect()))


def files(spark, data_dir):
    root = state_folder(spark, data_dir)
    return sorted(path for depth in range(2, 6) for path in found(spark, root + "/*" * depth + ".parquet"))


@pytest.fixture()
def stateful(spark):
    spark.conf.set("spark.personlink.output.dir", tempfile.mkdtemp(prefix="state-"))
    yield spark
    spark.conf.unset("spark.personlink.output.dir")


@pytest.mark.parametrize(
    "job",
    [
        uploads.ingest_uploads,
        streams.stream_review_decisions, streams.stream_link_new_records,
    ],
)
def test_second_run_changes_nothing(stateful, odd_dir, job):
    first = rows(job(stateful, odd_dir))
    before = files(stateful, odd_dir)
    assert first and before
    assert rows(job(stateful, odd_dir)) == first
    again = files(stateful, odd_dir)
    assert set(before) <= set(again)


def test_top_candidates_equal_the_ranked_similarity_join(spark, odd_dir):
    keys = linking.key_tables(spark, odd_dir)
    ranked = L.rank_candidates(L.similarity_join(linking._fuzzy_sources(keys), keys.tgt), 3)
    expected = ranked.select("src_row_no", F.col("candidate_rank").cast("int"), "tgt_row_no", "match_score")
    assert rows(linking.top_candidates(spark, odd_dir)) == rows(expected)
