"""Quality, insight and feature queries against their SQL statements."""

from __future__ import annotations

import pytest
from marketpulse.plans import quality as QP
from tests.oracle import compare, duck


def test_conform_types_matches_sql(spark, sf001, scratch):
    compare(QP.conform_types(spark, sf001, reject_path=f"{scratch}/rejects"), duck(sf001),
            QP.CONFORM_TYPES_SQL)
