"""Passenger manifest schemas for each pipeline stage."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ID = "passenger_id"

# Maps each manifest column, in order, to its header in the source CSV files.
HEADERS = {
    ID: "PassengerId",
    "survived": "Survived",
    "pclass": "Pclass",
    "name": "Name",
    "sex": "Sex",
    "age": "Age",
    "sibsp": "SibSp",
    "parch": "Parch",
    "ticket": "Ticket",
    "fare": "Fare",
    "cabin": "Cabin",
    "embarked": "Embarked",
}

COLUMNS = tuple(HEADERS)
CELLS = COLUMNS[1:]
UNLABELLED_COLUMNS = tuple(name for name in COLUMNS if name != "survived")
LABEL_COLUMNS = (ID, "survived")

# Required columns for each of the three manifest inputs.
INPUT_COLUMNS = {
    "labelled": COLUMNS,
    "unlabelled": UNLABELLED_COLUMNS,
    "labels": LABEL_COLUMNS,
}

NUMBER_TYPES = {
    "survived": "int",
    "pclass": "int",
    "age": "double",
    "sibsp": "int",
    "parch": "int",
    "fare": "double",
}

# Range of ages considered valid.
AGE_RANGE = (0.0, 100.0)

FEATURE_TYPES = {
    "family_size": "int",
    "is_alone": "int",
    "title": "string",
    "age_group": "string",
    "fare_group": "string",
    "deck": "string",
}

_SPARK_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
}
_RAW_TYPES = {ID: "bigint"} | dict.fromkeys(CELLS, "string")


def _build_schema(column_types: dict[str, str]) -> StructType:
    return StructType(
        [StructField(name, _SPARK_TYPES[dtype]) for name, dtype in column_types.items()]
    )


MERGED_SCHEMA = _build_schema(_RAW_TYPES)
CLEANED_SCHEMA = _build_schema(_RAW_TYPES | NUMBER_TYPES)
PROCESSED_SCHEMA = _build_schema(_RAW_TYPES | NUMBER_TYPES | FEATURE_TYPES)
