"""The declared schemas of the nine raw tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS: dict[str, StructType] = {
    "purchases": _schema(customer_id=_LONG, order_date=_DATE, product_id=_LONG),
    "menu": _schema(product_id=_LONG, product_name=_TEXT, price=_LONG),
    "members": _schema(customer_id=_LONG, join_date=_DATE),
    "customer_orders": _schema(
        order_id=_LONG,
        customer_id=_LONG,
        pizza_id=_LONG,
        exclusions=_TEXT,
        extras=_TEXT,
        order_time=_TIME,
    ),
    "runner_orders": _schema(
        order_id=_LONG,
        runner_id=_LONG,
        pickup_time=_TEXT,
        distance=_TEXT,
        duration=_TEXT,
    ),
    "runners": _schema(runner_id=_LONG, registration_date=_DATE),
    "pizza_names": _schema(pizza_id=_LONG, pizza_name=_TEXT),
    "pizza_recipes": _schema(pizza_id=_LONG, toppings=_TEXT),
    "pizza_toppings": _schema(topping_id=_LONG, topping_name=_TEXT),
}
