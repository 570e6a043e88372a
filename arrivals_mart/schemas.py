"""Declared schemas of the raw inputs and of the warehouse tables.

Reading with a declared schema avoids an inference pass over every input and
keeps types stable when a file lacks a field or holds a malformed value.
"""

from pyspark.sql import types as T

# Arrival records as delivered: SAS numerics arrive as doubles.
RAW_ARRIVALS = T.StructType(
    [
        T.StructField("cicid", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("i94yr", T.DoubleType()),
        T.StructField("i94mon", T.DoubleType()),
        T.StructField("i94cit", T.DoubleType()),
        T.StructField("i94res", T.DoubleType()),
        T.StructField("i94port", T.StringType()),
        T.StructField("arrdate", T.DoubleType()),
        T.StructField("i94mode", T.DoubleType()),
        T.StructField("i94addr", T.StringType()),
        T.StructField("depdate", T.DoubleType()),
        T.StructField("i94bir", T.DoubleType()),
        T.StructField("i94visa", T.DoubleType()),
        T.StructField("count", T.DoubleType()),
        T.StructField("dtadfile", T.StringType()),
        T.StructField("visapost", T.StringType()),
        T.StructField("occup", T.StringType()),
        T.StructField("biryear", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("airline", T.StringType()),
        T.StructField("admnum", T.LongType()),
        T.StructField("fltno", T.StringType()),
        T.StructField("visatype", T.StringType()),
    ]
)

# The eight raw attributes that identify a fact row.
FACT_ATTRIBUTES = ["i94yr", "i94mon", "i94addr", "arrdate", "depdate", "i94bir", "i94visa", "gender"]

# Columns of the raw arrival records that the warehouse uses.
WAREHOUSE_ARRIVAL_COLUMNS = [
    "source_file",
    "i94yr",
    "i94mon",
    "i94addr",
    "i94mode",
    "arrdate",
    "depdate",
    "i94bir",
    "i94visa",
    "gender",
]

WAREHOUSE_ARRIVALS = T.StructType([RAW_ARRIVALS[name] for name in WAREHOUSE_ARRIVAL_COLUMNS])

PORT_CITIES = T.StructType(
    [T.StructField("port", T.StringType()), T.StructField("city", T.StringType()), T.StructField("state_code", T.StringType())]
)

CITY_DEMOGRAPHICS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("median_age", T.DoubleType()),
        T.StructField("male_population", T.IntegerType()),
        T.StructField("female_population", T.IntegerType()),
        T.StructField("total_population", T.IntegerType()),
        T.StructField("number_of_veterans", T.IntegerType()),
        T.StructField("foreign_born", T.IntegerType()),
        T.StructField("average_household_size", T.DoubleType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("race_count", T.IntegerType()),
    ]
)

# Header of the semicolon-separated demographics file, by output column.
DEMOGRAPHICS_HEADERS = {
    "city": "City",
    "state": "State",
    "median_age": "Median Age",
    "male_population": "Male Population",
    "female_population": "Female Population",
    "total_population": "Total Population",
    "number_of_veterans": "Number of Veterans",
    "foreign_born": "Foreign-born",
    "average_household_size": "Average Household Size",
    "state_code": "State Code",
    "race": "Race",
    "race_count": "Count",
}

STATE_TEMPERATURES = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("AverageTemperature", T.DoubleType()),
        T.StructField("AverageTemperatureUncertainty", T.DoubleType()),
        T.StructField("State", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

STATES = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("total_male_population", T.LongType()),
        T.StructField("total_female_population", T.LongType()),
        T.StructField("total_population", T.LongType()),
        T.StructField("total_foreign_born", T.LongType()),
    ]
)

TEMPERATURES = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("AverageTemperature", T.DoubleType()),
        T.StructField("State", T.StringType()),
        T.StructField("state_code", T.StringType()),
    ]
)

FACT_COLUMNS = [
    "arrival_year",
    "arrival_month",
    "state",
    "arrival_date",
    "departure_date",
    "age",
    "visa_categories",
    "gender",
    "stayed_days",
]

ARRIVALS_FACT = T.StructType(
    [
        T.StructField("arrival_year", T.IntegerType()),
        T.StructField("arrival_month", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("arrival_date", T.DateType()),
        T.StructField("departure_date", T.DateType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("visa_categories", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("stayed_days", T.IntegerType()),
        T.StructField("person_id", T.LongType()),
    ]
)

QUALITY_REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
