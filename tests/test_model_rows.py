"""What the aggregates of the price models have to sort."""

import datetime

from equitylens.operators.backtest import price_models


def nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from nodes(plan.children().apply(i))


def test_moments_of_rows_without_a_model_are_not_aggregated(spark):
    day = datetime.date(2024, 1, 1)
    prices = spark.createDataFrame([(day + datetime.timedelta(k), "A", 100.0 + k % 7) for k in range(60)], "date date, symbol string, close_price double")
    models = price_models(prices)
    aggregates = [n for n in nodes(models._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Aggregate"]
    assert aggregates
    for aggregate in aggregates:
        read = aggregate.child().output()
        assert not {"gram", "xty"} & {read.apply(i).name() for i in range(read.size())}
    assert models.first()["n_forecasts"] > 0
