"""Declared schemas of the inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 columns of the long scraped results, in file order.
LONG_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("Year", T.LongType()),
        T.StructField("Election_Type", T.StringType()),
        T.StructField("Region", T.StringType()),
        T.StructField("Province", T.StringType()),
        T.StructField("Municipality", T.StringType()),
        T.StructField("Barangay", T.StringType()),
        T.StructField("Precinct_Code", T.LongType()),
        T.StructField("Candidate_Name", T.StringType()),
        T.StructField("Position", T.StringType()),
        T.StructField("Party", T.StringType()),
        T.StructField("Votes", T.LongType()),
        T.StructField("Total_Votes", T.LongType()),
        T.StructField("Total_Voters", T.LongType()),
        T.StructField("Percentage", T.DoubleType()),
        T.StructField("Contest_ID", T.LongType()),
        T.StructField("Candidate_ID", T.LongType()),
        T.StructField("Scraped_At", T.StringType()),
        T.StructField("Source", T.StringType()),
    ]
)

# The metadata part of a wide returns table; vote columns follow it.
WIDE_METADATA_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("municipality", T.StringType()),
        T.StructField("barangay", T.StringType()),
        T.StructField("machineId", T.LongType()),
        T.StructField("registeredVoters", T.LongType()),
        T.StructField("actualVoters", T.LongType()),
        T.StructField("validBallot", T.LongType()),
        T.StructField("overVotes", T.LongType()),
        T.StructField("underVotes", T.LongType()),
        T.StructField("validVotes", T.LongType()),
        T.StructField("obtainedVotes", T.LongType()),
    ]
)

# Properties-only view of a region boundary document; geometry is kept as
# an opaque field by readers that need the full document.
BOUNDARY_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField(
            "properties", T.StructType([T.StructField("REGION", T.StringType())])
        ),
    ]
)
