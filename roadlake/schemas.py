"""Schemas and fixed names shared across the lake layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw accident export as a headered CSV reader with declared types sees it.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("Source", T.StringType()),
        T.StructField("Severity", T.StringType()),
        T.StructField("Start_Time", T.StringType()),
        T.StructField("End_Time", T.StringType()),
        T.StructField("Start_Lat", T.StringType()),
        T.StructField("Start_Lng", T.StringType()),
        T.StructField("End_Lat", T.StringType()),
        T.StructField("End_Lng", T.StringType()),
        T.StructField("Distance_mi", T.DoubleType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Street", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("County", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("Zipcode", T.StringType()),
        T.StructField("Country", T.StringType()),
        T.StructField("Timezone", T.StringType()),
        T.StructField("Airport_Code", T.StringType()),
        T.StructField("Weather_Timestamp", T.StringType()),
        T.StructField("Temperature_F", T.DoubleType()),
        T.StructField("Humidity_pct", T.DoubleType()),
        T.StructField("Pressure_in", T.DoubleType()),
        T.StructField("Visibility_mi", T.DoubleType()),
        T.StructField("Wind_Direction", T.StringType()),
        T.StructField("Wind_Speed_mph", T.DoubleType()),
        T.StructField("Precipitation_in", T.DoubleType()),
        T.StructField("Weather_Condition", T.StringType()),
        T.StructField("Crossing", T.BooleanType()),
        T.StructField("Junction", T.BooleanType()),
        T.StructField("Traffic_Signal", T.BooleanType()),
        T.StructField("Sunrise_Sunset", T.StringType()),
    ]
)

# Silver keeps the report id, seven typed columns and the event-date parts.
SILVER_COLUMNS = (
    "ID",
    "Start_Time",
    "Start_Lat",
    "Start_Lng",
    "Severity",
    "Description",
    "City",
    "State",
    "year",
    "month",
    "day",
)
DATE_PARTS = ("year", "month", "day")

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("Start_Time", T.TimestampType()),
        T.StructField("Start_Lat", T.DoubleType()),
        T.StructField("Start_Lng", T.DoubleType()),
        T.StructField("Severity", T.IntegerType()),
        T.StructField("Description", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
    ]
)

# One confusion cell: actual class, predicted class, number of rows.
CELL_SCHEMA = T.StructType(
    [
        T.StructField("Severity", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ]
)

# A metrics document: accuracy beside the list of its confusion cells.
METRICS_SCHEMA = T.StructType(
    [
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("confusion_matrix", T.ArrayType(CELL_SCHEMA)),
    ]
)

# Model inputs: seven features in the forest's fixed order, and the label.
FEATURE_COLUMNS = ("Start_Lat", "Start_Lng", "City_index", "State_index", "year", "month", "day")
CATEGORICAL_COLUMNS = ("City", "State")
MODEL_INPUT_COLUMNS = ("Start_Lat", "Start_Lng", "City", "State", "year", "month", "day", "Severity")
LABEL = "Severity"
