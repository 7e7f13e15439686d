from __future__ import annotations

import pytest

from tillhouse.exchange import product_export
from tillhouse.sources.tables import CsvExport


def test_export_raises_when_product_is_missing(spark, tmp_path):
    with pytest.raises(RuntimeError, match="2 lines for 3 products"):
        product_export.export_per_product(
            spark.range(2), spark.range(3), CsvExport(spark, tmp_path)
        )
