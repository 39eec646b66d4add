"""All layer tables back to an earlier refresh, or none."""

import pytest

from layerloom import catalog
from layerloom.plans import layers
from layerloom.plans.inputs import RawInputs
from layerloom.sinks.tables import LayerTable
from warehouse_data import data_dir, rows_of

SF = "sf0.001"


def rows(spark, wh):
    return {name: rows_of(t.read()) for name, t in wh.tables(spark).items()}


def test_restore_returns_all_tables_or_none(spark, tmp_path, monkeypatch):
    wh, zones = catalog._refreshed(spark, data_dir(SF), "restore"), catalog.zone_source(data_dir(SF))
    good = rows(spark, wh)
    # A made-up bad delivery for the test: a part of the trips.
    RawInputs(data_dir(SF)).trips(spark).where("payment_type = 1").write.parquet(f"{tmp_path}/bad")
    layers.refresh_all(spark, layers.RawSource(f"{tmp_path}/bad", "parquet", "bad"), zones, wh)
    bad = rows(spark, wh)
    assert bad != good
    with pytest.raises(layers.RefreshGone):
        layers.restore_earlier_refresh(spark, wh, back=2)

    restore, restored = LayerTable.restore, []

    def stop_at_fourth(table, version):
        if len(restored) == 3:
            raise InterruptedError
        restored.append(restore(table, version))

    monkeypatch.setattr(LayerTable, "restore", stop_at_fourth)
    with pytest.raises(InterruptedError):
        layers.restore_earlier_refresh(spark, wh)
    monkeypatch.setattr(LayerTable, "restore", restore)
    layers.restore_earlier_refresh(spark, wh)
    assert rows(spark, wh) == good
    layers.update_fact_trip(spark, wh)
    assert rows(spark, wh) == good

    # Made-up loss for the test: a state whose files no longer have the recorded size.
    layers.refresh_all(spark, layers.RawSource(f"{tmp_path}/bad", "parquet", "bad"), zones, wh)
    before = {n: t.version for n, t in wh.tables(spark).items()}
    size = LayerTable.stored_size
    monkeypatch.setattr(LayerTable, "stored_size", lambda t, v: [0, 0] if t.path.endswith("silver/trips") else size(t, v))
    with pytest.raises(layers.RefreshGone, match="silver_trips"):
        layers.restore_earlier_refresh(spark, wh)
    assert before == {n: t.version for n, t in wh.tables(spark).items()}
