"""Steps that large surveys share carry only what the reports use."""

from trawlspark.plans import survey
from trawlspark.sources.tables import SurveyTables


def test_merged_parts_carry_only_used_columns(spark, store):
    s = survey.Survey(SurveyTables.from_folder(spark, store), staged=False)
    assert set(s.merged_parts.columns) == set(survey.PART_COLUMNS)
