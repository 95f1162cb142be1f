from evlake.functions import text_to_int
from evlake.operators.casts import cast_numeric
from evlake.schemas import NUMERIC_FIELDS, RECORD_FIELDS

from golden import golden_frame


def test_text_to_int_rule(spark):
    cases = [
        (" 12 ", 12), ("12.7", 12), ("-12.7", -12), ("30.0", 30), ("", None), ("1e3", None),
        ("n/a", None), ("2147483648", None), ("2147483647", 2147483647), ("-2147483648", -2147483648),
        (".5", 0), ("5.", 5), ("+7", 7), (None, None), ("1.1e5", None), ("69900.00", 69900),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", text_to_int("t").alias("v")).collect()}
    assert [got[i] for i in range(len(cases))] == [v for _, v in cases]


def test_cast_numeric_keeps_columns_and_order(spark):
    typed = cast_numeric(golden_frame(spark))
    assert typed.columns == RECORD_FIELDS
    types = dict(typed.dtypes)
    assert all(types[c] == "int" for c in NUMERIC_FIELDS)
    assert sum(types[c] == "string" for c in RECORD_FIELDS) == 23
    assert [r[0] for r in typed.select("electric_range").collect()] == [200, 0, 30, 40, None, 1001, 1000, None]
