"""Cell classes on their boundaries: exact text, no trimming, case matters."""

import pytest
from pyspark.sql import functions as F

from quarry.functions import (
    cell_is_boolean,
    cell_is_date,
    cell_is_decimal,
    cell_is_int32,
    cell_is_int64,
    cell_is_integer,
    cell_is_numeric,
)

CASES = [
    # text, integer, int32, int64, numeric, decimal, date, boolean
    ("5", True, True, True, True, False, False, False),
    ("+5", True, True, True, True, False, False, False),
    ("-2147483648", True, True, True, True, False, False, False),
    ("2147483648", True, False, True, True, False, False, False),
    ("9223372036854775808", True, False, False, True, False, False, False),
    (" 5", False, False, False, False, False, False, False),
    ("5.", False, False, False, True, True, False, False),
    (".5", False, False, False, True, True, False, False),
    ("-.5e-3", False, False, False, True, True, False, False),
    ("1e5", False, False, False, False, False, False, False),
    ("1,5", False, False, False, False, False, False, False),
    ("2001-2-3", False, False, False, False, False, True, False),
    ("2001-02-29", False, False, False, False, False, False, False),
    ("2/29/2004", False, False, False, False, False, True, False),
    ("March 5, 1994", False, False, False, False, False, True, False),
    ("march 5, 1994", False, False, False, False, False, False, False),
    ("True", False, False, False, False, False, False, True),
    ("true", False, False, False, False, False, False, False),
]


@pytest.fixture(scope="module")
def classified(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "v string")
    v = F.col("v")
    rows = df.select("v", cell_is_integer(v), cell_is_int32(v), cell_is_int64(v),
                     cell_is_numeric(v), cell_is_decimal(v), cell_is_date(v),
                     cell_is_boolean(v)).collect()
    return {r[0]: tuple(bool(x) for x in r[1:]) for r in rows}


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_cell_classes(classified, case):
    assert classified[case[0]] == case[1:]
