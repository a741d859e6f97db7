"""Replacing a table that is read, stopped at each step."""

import uuid

import pytest
from pyspark.sql import functions as F

from nimbus.operators import facts, forecast, responses
from nimbus.plans.versions import VersionedTable, write_forecast
from nimbus.plans.warehouse import HOURLY_FACT_TABLE, Warehouse
from nimbus.session import work_dir
from nimbus.sources.tables import read_responses


class Stopped(Exception):
    pass


class StopsWriting(VersionedTable):
    def _fill(self, copy, rows):
        super()._fill(copy, rows.where("time_id < 12"))
        raise Stopped


class StopsBeforeTheSwitch(VersionedTable):
    def _switch(self, copy):
        raise Stopped


class StopsAfterTheSwitch(VersionedTable):
    def _switch(self, copy):
        super()._switch(copy)
        raise Stopped


def rows(df, *columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_readers_find_old_or_new_rows(spark, sf0001):
    wh = Warehouse(spark, work_dir(spark, "test-warehouse"), prefix=f"t{uuid.uuid4().hex[:8]}_")
    old = facts.fact_hourly(responses.silver_rows(read_responses(spark, sf0001)), facts.Stamp.new()).checkpoint()
    new = forecast.forecast(old).checkpoint()
    fact = VersionedTable(wh, HOURLY_FACT_TABLE)
    for stopping, found in ((StopsWriting, old), (StopsBeforeTheSwitch, old), (StopsAfterTheSwitch, new)):
        fact.replace(old)
        reader = fact.read()  # planned before the replacement, and still at the old rows after it
        with pytest.raises(Stopped):
            write_forecast(stopping(wh, HOURLY_FACT_TABLE))
        assert rows(fact.read(), *found.columns) == rows(found, *found.columns)
        assert reader.count() == old.count()
        for _ in range(2):
            assert rows(write_forecast(fact), *new.columns) == rows(new, *new.columns)
    assert wh.table(HOURLY_FACT_TABLE).where(F.col("is_forecast").isNull()).count() == 0
    stored = {r.tableName for r in spark.sql(f"SHOW TABLES IN `{wh.namespace('fact')}`").collect()}
    assert stored == {"hourly_weather_data", "hourly_weather_data__a", "hourly_weather_data__b"}
