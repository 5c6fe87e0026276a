"""Streams over tables that have arrived in several files."""

from personlink.plans import streams
from personlink.session import found, state_folder
from tests.tables import day, write_tables


def test_a_backlog_of_files_is_one_batch_and_later_files_are_merged(spark):
    # Made-up verdicts: each pair is reviewed three times.
    folder = write_tables(spark, review_decisions=[])
    path = f"{folder}/review_decisions.parquet"

    def arrive(decision_id, decision):
        rows = [
            {"decision_id": decision_id, "record_id": "1", "license_id": "RN-1", "decision": decision, "decided_at": day(decision_id)},
            {"decision_id": decision_id + 10, "record_id": "2", "license_id": "RN-2", "decision": decision, "decided_at": day(9 - decision_id)},
        ]
        spark.read.parquet(f"{write_tables(spark, review_decisions=rows)}/review_decisions.parquet").write.mode("append").parquet(path)

    def verdicts():
        rows = streams.stream_review_decisions(spark, folder).collect()
        return {(r["record_id"], r["license_id"]): (r["decision"], r["n_reviews"]) for r in rows}

    arrive(1, "match")
    arrive(2, "non-match")
    assert verdicts() == {("1", "RN-1"): ("non-match", 2), ("2", "RN-2"): ("match", 2)}
    commits = state_folder(spark, folder) + "/stream_review_decisions/checkpoint/commits/[0-9]*"
    assert len(found(spark, commits)) == 1
    arrive(3, "unsure")
    assert verdicts()[("1", "RN-1")] == ("unsure", 3)
    assert len(found(spark, commits)) == 2
