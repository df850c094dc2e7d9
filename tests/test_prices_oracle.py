"""Price jobs against reference SQL on the landed tables."""

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same
from tidemark.plans import prices as PP

CASES = [
    (PP.refresh_equity_bars, PP.REFRESH_EQUITY_BARS_SQL),
    (PP.equity_bar_marks, PP.EQUITY_BAR_MARKS_SQL),
    (PP.bars_outside_calendar, PP.BARS_OUTSIDE_CALENDAR_SQL),
    (PP.duplicate_landings, PP.DUPLICATE_LANDINGS_SQL),
    (PP.refresh_crypto_bars, PP.REFRESH_CRYPTO_BARS_SQL),
    (PP.register_equity_symbols, PP.REGISTER_EQUITY_SYMBOLS_SQL),
    (PP.register_crypto_symbols, PP.REGISTER_CRYPTO_SYMBOLS_SQL),
    (PP.find_unregistered, PP.FIND_UNREGISTERED_SQL),
    (PP.new_equity_rows_since_mark, PP.NEW_EQUITY_ROWS_SINCE_MARK_SQL),
    (PP.refresh_prices, PP.REFRESH_PRICES_SQL),
    (PP.check_references, PP.CHECK_REFERENCES_SQL),
    (PP.bar_corrections, PP.BAR_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, sf):
    folder = data_dir(sf)
    assert_same(job(spark, folder), folder, sql)
