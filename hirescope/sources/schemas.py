"""Declared schemas of the raw feeds.

Jobs read with these instead of inferring, so a day whose lists are all empty
or whose optional fields are all missing still yields the same columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOCATION = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("founded", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("teamSize", T.StringType()),
])

COMPANY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("brand", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("public", T.BooleanType()),
    T.StructField("slug", T.StringType()),
    T.StructField("awards", T.ArrayType(T.StructType([
        T.StructField("icon", T.StringType()), T.StructField("title", T.StringType())]))),
    T.StructField("images", T.ArrayType(T.StructType([
        T.StructField("collection", T.StringType()), T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType())]))),
    T.StructField("locations", T.ArrayType(LOCATION)),
    T.StructField("perks", T.ArrayType(T.StructType([
        T.StructField("icon", T.StringType()), T.StructField("text", T.StringType()),
        T.StructField("title", T.StringType())]))),
    T.StructField("values", T.ArrayType(T.StructType([
        T.StructField("icon", T.StringType()), T.StructField("text", T.StringType()),
        T.StructField("title", T.StringType())]))),
])

# Scalar post fields of the job API, in feed order, with their types.
POST_SCALARS: list[tuple[str, T.DataType]] = [
    ("companyId", T.LongType()),
    ("postedAt", T.LongType()),
    ("title", T.StringType()),
    ("slug", T.StringType()),
    ("role", T.StringType()),
    ("seniority", T.StringType()),
    ("jobType", T.StringType()),
    ("jobTypeComment", T.StringType()),
    ("businessTravelComment", T.StringType()),
    ("description", T.StringType()),
    ("productDescription", T.StringType()),
    ("homeOfficeDays", T.LongType()),
    ("homeOfficePer", T.StringType()),
    ("mainDatabase", T.StringType()),
    ("primaryLanguage", T.StringType()),
    ("secondaryLanguage", T.StringType()),
    ("primaryPlatform", T.StringType()),
    ("secondaryPlatform", T.StringType()),
    ("salaryMin", T.LongType()),
    ("salaryMax", T.LongType()),
    ("salaryCurrency", T.StringType()),
    ("salaryPeriod", T.StringType()),
    ("teamSizeMin", T.LongType()),
    ("teamSizeMax", T.LongType()),
    ("teamLead", T.StringType()),
    ("teamLeadName", T.StringType()),
    ("teamLeadRole", T.StringType()),
    ("teamLeadImage", T.StringType()),
    ("businessTraveling", T.BooleanType()),
    ("customerFacing", T.BooleanType()),
    ("fullyRemote", T.BooleanType()),
    ("offeringStock", T.BooleanType()),
    ("public", T.BooleanType()),
]

POST_LISTS: list[tuple[str, T.DataType]] = [
    ("activities", T.ArrayType(T.StructType([
        T.StructField("timePercents", T.LongType()), T.StructField("title", T.StringType())]))),
    ("benefits", T.ArrayType(T.StructType([T.StructField("title", T.StringType())]))),
    ("requirements", T.ArrayType(T.StructType([T.StructField("title", T.StringType())]))),
    ("responsibilities", T.ArrayType(T.StructType([T.StructField("title", T.StringType())]))),
    ("hiringProcessSteps", T.ArrayType(T.StringType())),
    ("tools", T.ArrayType(T.StringType())),
    ("locations", T.ArrayType(LOCATION)),
    ("productImages", T.ArrayType(T.StringType())),
]

# One element of an API response page: a post with every nested field.
API_POST = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(n, t) for n, t in POST_SCALARS]
    + [T.StructField(n, t) for n, t in POST_LISTS]
    + [T.StructField("company", COMPANY)]
)

# A landed post row: the element plus the day and page it was fetched for.
API_POST_ROW = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
    + [f for f in API_POST.fields if f.name != "id"]
)

# Scalar fields the base post table keeps (the team lead's image link is unused).
BASE_POST_SCALARS = [n for n, _ in POST_SCALARS if n != "teamLeadImage"]

BOARD_PAGE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

MARKET_PAGE = BOARD_PAGE

# Geocoder answer stored as JSON text in each location's ``address``.
_POINT = T.StructType([T.StructField("lat", T.StringType()), T.StructField("lng", T.StringType())])
_BOX = T.StructType([T.StructField("northeast", _POINT), T.StructField("southwest", _POINT)])
GEOCODE = T.StructType([
    T.StructField("address_components", T.ArrayType(T.StructType([
        T.StructField("long_name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("types", T.ArrayType(T.StringType())),
    ]))),
    T.StructField("formatted_address", T.StringType()),
    T.StructField("geometry", T.StructType([
        T.StructField("location", _POINT),
        T.StructField("location_type", T.StringType()),
        T.StructField("viewport", _BOX),
        T.StructField("bounds", _BOX),
    ])),
    T.StructField("place_id", T.StringType()),
    T.StructField("types", T.ArrayType(T.StringType())),
])
