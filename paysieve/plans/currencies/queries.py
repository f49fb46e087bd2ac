"""Queries across currencies and bank locations."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs.publishing import publish_metrics
from paysieve.plans import inputs
from paysieve.sources.tables import read_table
