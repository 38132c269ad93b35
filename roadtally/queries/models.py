"""Queries that train and apply machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.analytics import models, profiles
from roadtally.sources.inputs import load


def learn_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the last week's boxes as truck or car by size and position, to cross-check the detector."""
    return models.classify_vehicle_types(
        load(spark, data_dir, "detections"), load(spark, data_dir, "segments")
    )


def forecast_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each camera's hourly volume for the last week from the preceding weeks."""
    return models.forecast_hourly_volume(load(spark, data_dir, "tracking_data"))


def speeding_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of speeding in the last week from site, direction, vehicle type and hour."""
    return models.predict_speeding_risk(load(spark, data_dir, "tracking_data"))


def cluster_camera_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cameras by their daily traffic profile."""
    return profiles.cluster_camera_profiles(load(spark, data_dir, "tracking_data"))
