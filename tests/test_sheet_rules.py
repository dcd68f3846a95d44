import pytest

from merchflow.operators import sheet_cleaning
from merchflow.sources.tables import read_table

SCALES = ["sf0.01", "odd"]


def _docs(spark, root):
    rows = read_table(spark, root, "sheet_rows").collect()
    out = {}
    for r in rows:
        out.setdefault(r.position, (r.row_id, r.payload))
    return out


@pytest.fixture(scope="module", params=SCALES)
def sheet_data(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, _docs(spark, root)


def test_prices_are_rounded_once(spark):
    """Made-up cells whose digits beyond the third decimal must not round up first."""
    prices = {'"0.00499999999999999999999"': "0.00", "0.00499999999999999999999": "0.00", '"2.675"': "2.68", "1e1": "10.00", "true": "1.00"}
    rows = [(f"r{i}", i, f'{{"unit_price": {p}}}') for i, p in enumerate(prices)]
    exported = spark.createDataFrame(rows, "row_id string, position bigint, payload string").selectExpr("*", "now() as exported_at")
    got = sorted(sheet_cleaning.clean_prices(exported).collect(), key=lambda r: r.position)
    assert [str(r.unit_price) for r in got] == list(prices.values())
