"""Column types shared by every layer.

Money is stored at two decimal places and ratios at nine, never as floating
point: a day of integer zeros must not turn spend into an integer column, and
cents must survive every sum.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(20, 9)
PERCENT_1DP = DecimalType(20, 1)

# Names used in field specifications (see functions.json.project_json).
KINDS: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "money": MONEY,
    "rate": RATE,
    "date": DateType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
}
