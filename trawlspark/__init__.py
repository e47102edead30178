"""trawlspark: trawl-survey abundance estimation as Spark DataFrame jobs.

The package turns nested survey records (cruise, tow, catch, specimen) into
swept-area densities, stratified abundance and biomass indices, length
distributions corrected for net capture efficiency and kriged density
surfaces.  Every operator takes and returns DataFrames, so a whole series of
survey years runs as one Spark plan keyed by ``survey_year``.
"""

from trawlspark.plans.survey import Survey
from trawlspark.sources.tables import SurveyTables

__all__ = ["Survey", "SurveyTables"]
