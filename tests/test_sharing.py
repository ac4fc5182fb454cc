import os

from cohortlab import jobs


def test_copy_tells_the_same_without_ids(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    extract, copy = jobs.cohort_extract(spark, source).collect(), jobs.shareable_extract(spark, source)
    assert not {"profile_id", "transfer_id", "ces_comment"} & set(copy.columns)
    same = [c for c in copy.columns if c not in ("profile_key", "transfer_no")]
    rows = copy.collect()
    assert sorted(str([r[c] for c in same]) for r in rows) == sorted(str([r[c] for c in same]) for r in extract)
    assert len({r.profile_key for r in rows}) == len({r.profile_id for r in extract})
    assert len({(r.profile_key, r.transfer_no) for r in rows}) == len(rows)
    assert sum(r.transfer_no is None for r in rows) == sum(r.transfer_id is None for r in extract)
