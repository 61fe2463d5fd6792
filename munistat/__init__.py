"""munistat: census-section and municipal-boundary statistics on Spark.

Reads zipped census CSV members and zipped Shapefile boundary layers, joins
census sections to municipalities by their text area code, sums indicators
per municipality and province, computes planar polygon areas, and stores
validated tables that answer density and education-share questions.

Every public function takes and returns DataFrames or Columns; no data rows
pass through the Spark driver.
"""

from munistat.functions.codes import (
    INDICATORS,
    CODE_COLUMNS,
    SAMPLE_MEMBER,
    census_members,
    empty_as_null,
    municipality_code,
    parse_count,
)

__all__ = [
    "INDICATORS",
    "CODE_COLUMNS",
    "SAMPLE_MEMBER",
    "census_members",
    "empty_as_null",
    "municipality_code",
    "parse_count",
]
