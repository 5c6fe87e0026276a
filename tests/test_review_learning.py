"""What is learnt from reviewers' verdicts, and the reports they work on, over rows made up for the test."""
from personlink.plans.reviews import learn_match_weights, tune_threshold
from tests.tables import write_tables

OTHER_DAY = {"individual_birthdate": "1991-05-06"}
STRANGER = OTHER_DAY | {"individual_name": "Xu Wick", "individual_gender": "M"}


def name(number):
    return "".join("abcdefghij"[int(digit)] for digit in f"{number:03}") + " deghab"


def judged(spark, pairs):
    """Tables in which the n-th student and licence were judged, from (columns that the licence changes, decision)."""
    students = [{"record_id": f"s{n}", "individual_name": name(n)} for n in range(len(pairs))]
    licences = [{"license_id": f"l{n}", "individual_name": name(n)} | changes for n, (changes, _) in enumerate(pairs)]
    verdicts = [{"record_id": f"s{n}", "license_id": f"l{n}", "decision": decision} for n, (_, decision) in enumerate(pairs)]
    return write_tables(spark, program_records=students, license_records=licences, review_decisions=verdicts)


def test_threshold_with_the_best_balance(spark):
    """Scores are 100 for equal people and 70 where the birthdate differs: from 70 on, 4 of 5 pairs are right and none is missed."""
    nameless = {"individual_name": None}
    pairs = [({}, "match")] * 3 + [(OTHER_DAY, "match"), (OTHER_DAY, "non-match"), (STRANGER, "non-match"), (STRANGER, "non-match")]
    (row,) = tune_threshold(spark, judged(spark, pairs + [(STRANGER, "unsure"), (nameless, "match")])).collect()
    assert (row.threshold, row.precision, row.recall, row.n_labelled) == (70.0, 0.8, 1.0, 7)
    assert abs(row.f1 - 8 / 9) < 1e-12


def test_weights_follow_the_field_that_decides(spark):
    """Names decide here; birthdates agree for half of the right and half of the wrong pairs."""
    wrong = {"individual_name": "Xu Wick"}
    pairs = [(({}, "match"), (OTHER_DAY, "match"), (wrong, "non-match"), (wrong | OTHER_DAY, "non-match"))[n % 4] for n in range(120)]
    learnt = {row.feature: row for row in learn_match_weights(spark, judged(spark, pairs)).collect()}
    assert set(learnt) == {"name", "date", "gender"}
    assert abs(sum(row.weight for row in learnt.values()) - 1) < 1e-9
    assert learnt["name"].weight > 0.8
    assert learnt["name"].held_out_accuracy == 1 and learnt["name"].held_out_auc == 1
