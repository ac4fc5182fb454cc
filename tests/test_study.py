from pyspark.sql import functions as F

from cohortlab import Study, jobs
from cohortlab.sources.schemas import SOURCES


def test_reports_follow_changed_sources(spark, data_dir, tmp_path):
    """The second half of the messages lands after the first report."""
    for name in SOURCES:
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        rows = rows.where("message_id % 2 = 0") if name == "feedback_messages" else rows
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    first = jobs.survey_responses(spark, str(tmp_path))
    before, study = first.count(), Study.open(spark, str(tmp_path))
    assert Study.open(spark, str(tmp_path)) is study and first.is_cached

    late = spark.read.parquet(f"{data_dir}/sf0.001/feedback_messages.parquet").where("message_id % 2 = 1")
    late.write.mode("append").parquet(f"{tmp_path}/feedback_messages.parquet")
    after = jobs.survey_responses(spark, str(tmp_path))
    whole = jobs.survey_responses(spark, f"{data_dir}/sf0.001")
    assert before < after.count() == whole.count()
    assert after.exceptAll(whole).isEmpty()
    assert not first.is_cached and after.select(F.count("*")).first()[0] > before
