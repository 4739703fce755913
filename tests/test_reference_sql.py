import pytest

from loadpanel.plans import  forecasts, ingestion, profiling
from loadpanel.plans.reference_sql import REFERENCE_SQL
from sql_compare import assert_same

QUERIES = {
    "dr_event_hours": ingestion.dr_event_hours,
    "station_metadata": ingestion.station_metadata,
    "hourly_load": ingestion.hourly_load,
    "station_summary": ingestion.station_summary,
    "weather_hourly": ingestion.weather_hourly,
    "effective_forecasts": forecasts.effective_forecasts,
    "forecast_metrics": forecasts.forecast_metrics,
    "classification_metrics": forecasts.classification_metrics,
    "mean_clean_load_by_hour": profiling.mean_clean_load_by_hour,
    "weather_daily": ingestion.weather_daily,
    "weather_monthly_precipitation": ingestion.weather_monthly_precipitation,
    "load_distribution": profiling.load_distribution,
    "dr_timing": profiling.dr_timing,
    "geocode_stations": ingestion.geocode_stations,
    "residual_summary": forecasts.residual_summary,
    "error_by_hour_weekday": forecasts.error_by_hour_weekday,
    "error_by_magnitude": forecasts.error_by_magnitude,
    "worst_predictions": forecasts.worst_predictions,
    "confusion_matrix": forecasts.confusion_matrix,
    "confidence_summary": forecasts.confidence_summary,
    "peak_trough_hours": profiling.peak_trough_hours,
    "largest_outliers": profiling.largest_outliers,
    "dr_vs_normal": profiling.dr_vs_normal,
    "misclassification_patterns": forecasts.misclassification_patterns,
    "accuracy_by_time": forecasts.accuracy_by_time,
    "describe_columns": profiling.describe_columns,
    "weekend_holiday_ratios": profiling.weekend_holiday_ratios,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, sf001, name):
    assert_same(QUERIES[name](spark, sf001), sf001, REFERENCE_SQL[name])
