"""Column expressions for census area codes and indicator counts.

The census archive delivers every field as text. Area codes must stay text
until after the join (a province code of ``08`` is not the number 8), while
indicator counts are read as integers only where they are summed or typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Area-code columns of a census line, in header order.
CODE_COLUMNS = ["ccaa", "cpro", "cmun", "dist", "secc"]

# The 36 indicator columns of the 2011 census-section file, in header order.
INDICATORS = [
    "t1_1",
    "t2_1", "t2_2",
    "t3_1", "t3_2", "t3_3",
    "t4_1", "t4_2", "t4_3",
    "t5_1", "t5_2", "t5_3", "t5_4",
    "t6_1", "t6_2", "t6_3", "t6_4",
    "t7_1", "t7_2", "t7_3",
    "t8_1",
    "t9_1",
    "t10_1", "t10_2", "t10_3", "t10_4",
    "t11_1",
    "t12_1", "t12_2", "t12_3", "t12_4", "t12_5",
    "t13_1", "t13_2", "t13_3", "t13_4",
]

# Columns of the sample member's header: codes, then indicators.
HEADER_COLUMNS = CODE_COLUMNS + INDICATORS

# Member file names of the 19 autonomous-community files that make up the census.
CENSUS_MEMBER_TEMPLATE = "C2011_ccaa{:02d}_Indicadores.csv"
CENSUS_MEMBERS = [CENSUS_MEMBER_TEMPLATE.format(n) for n in range(1, 20)]

# The member whose header defines the census table's columns.
SAMPLE_MEMBER = CENSUS_MEMBERS[0]

# A count cell: ASCII decimal digits with optional surrounding spaces.
COUNT_PATTERN = r"^ *[0-9]+ *\z"

# Width of the municipality part of the five-character municipality code.
MUNI_CODE_WIDTH = 3


def is_census_member(member: Column) -> Column:
    """True for exactly the 19 community members; copies and other names are false.

    Written as an IN list of literals so that Parquet scans can skip row groups.
    """
    return member.isin(CENSUS_MEMBERS)


def census_members(df: DataFrame, member_col: str = "member") -> DataFrame:
    """Keep the rows of the 19 community members, duplicates included.

    A table without the member column is an already loaded census table and
    passes through whole.
    """
    if member_col not in df.columns:
        return df
    return df.where(is_census_member(F.col(member_col)))


def null_if_empty(c: Column) -> Column:
    """An empty string becomes NULL; everything else, spaces included, stays."""
    return F.nullif(c, F.lit(""))


def empty_as_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn empty text into NULL in every string column (or the given ones)."""
    cols = columns if columns is not None else [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    wanted = set(cols)
    return df.select(*[null_if_empty(F.col(c)).alias(c) if c in wanted else F.col(c) for c in df.columns])


def municipality_code(cpro: Column, cmun: Column, width: int = MUNI_CODE_WIDTH) -> Column:
    """Province code followed by the municipality code padded with '0' (or cut) to ``width``.

    Empty text counts as NULL and NULL propagates. Codes stay text: '8' never
    becomes '08', spaces and case are kept in the province part.
    """
    return F.concat(null_if_empty(cpro), F.lpad(null_if_empty(cmun), width, "0"))


def clean_code(c: Column, width: int) -> Column:
    """An area code of up to ``width`` digits, without outer spaces and filled up with '0'; NULL for other text."""
    return F.when(F.trim(c).rlike(rf"^[0-9]{{1,{width}}}\z"), F.lpad(F.trim(c), width, "0"))


def is_count(c: Column) -> Column:
    """True when the text is a valid count (digits, optional surrounding spaces)."""
    return c.rlike(COUNT_PATTERN)


def try_count(c: Column) -> Column:
    """The count as a 32-bit integer; NULL for NULL, empty, malformed or too large text."""
    return F.when(is_count(c), F.trim(c).try_cast("int"))


def is_bad_count(c: Column) -> Column:
    """True for text that is neither NULL, empty nor a valid count."""
    return c.isNotNull() & (c != "") & ~is_count(c)


def parse_count(c: Column, name: str = "count") -> Column:
    """Strict integer read: NULL or '' gives NULL, a valid count its value, anything else fails the job."""
    return (
        F.when(c.isNull() | (c == ""), F.lit(None).cast("int"))
        .when(is_count(c), F.trim(c).cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit(f"not an integer count in {name}: '"), c, F.lit("'"))).cast("int"))
    )


def fail_if(condition: Column, message: Column | str) -> Column:
    """NULL normally; fails the job on a row where ``condition`` holds."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.raise_error(msg))
