from cohortlab.plans.monitor import comment_terms_by_band


def test_words_with_accents_and_marks(spark):
    """Comments made up for the test: composed and combining accents, other scripts, repeated words, no words."""
    rows = [
        (1, "Slow SLOW été!"), (2, "slow,été"), (None, "x2y ́z"), (6, "नि 登录 slow"), (7, "12 \U0001f600"), (7, None), (7, ""),
    ]
    responses = spark.createDataFrame(rows, "ces_score int, ces_comment string")
    got = {r.term: (r.low_comments, r.high_comments, r.low_share, r.high_share, r.share_gap) for r in comment_terms_by_band(responses, 6).collect()}
    only_low, only_high = (1, 0, 1 / 3, 0.0, 1 / 3), (0, 1, 0.0, 1.0, -1.0)
    assert got == {
        "slow": (2, 1, 2 / 3, 1.0, 2 / 3 - 1.0),
        **dict.fromkeys(["été", "été", "x", "y", "z"], only_low),
        **dict.fromkeys(["नि", "登录"], only_high),
    }
    high = comment_terms_by_band(responses.where("ces_score > 5"), 6).collect()
    assert {r.low_share for r in high} == {None}
