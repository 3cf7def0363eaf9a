"""Every query returns exactly its documented columns and Spark types."""

from __future__ import annotations

import pytest

from lastmile import jobs

DELIVERY_COLUMNS = ("delivery_id bigint, trip_id bigint, tracking_number string, customer_name string, "
                    "delivery_address string, package_weight_kg decimal(10,2), "
                    "scheduled_datetime timestamp_ntz, delivered_datetime timestamp_ntz, "
                    "delivery_status string, recipient_signature boolean")

EXPECTED = {
    "vehicle_cost_per_km": "vehicle_id bigint, trips bigint, distance_km decimal(20,2), fuel_cost decimal(20,2), "
                           "toll_cost decimal(20,2), maintenance_cost decimal(20,2), total_cost decimal(20,2), "
                           "cost_per_km double",
    "double_booked_trips": "trip_id bigint, vehicle_id bigint, driver_id bigint, vehicle_conflicts bigint, "
                           "driver_conflicts bigint",
    "customer_dimension_refresh": "customer_key bigint, customer_id bigint, customer_name string, "
                                  "customer_type string, city string, first_delivery_date date, "
                                  "total_deliveries int, customer_category string",
    "segment_sales_monthly": "month date, customer_type string, segment string, customers bigint, "
                             "deliveries bigint, revenue decimal(20,2), on_time_share double",
    "fact_correction_load": "delivery_id bigint, delivery_status string, delivered_time_key int, "
                            "delivery_time_minutes int, delay_minutes int, is_on_time boolean, update_id bigint, "
                            "updated_at timestamp_ntz",
    "sales_view": "full_date date, customer_name string, customer_type string, package_weight_kg decimal(10,2), "
                  "delivery_status string, revenue_per_delivery decimal(10,2)",
    "operations_view": "full_date date, hora string, license_plate string, conductor string, route_code string, "
                       "customer_name string, delivery_time_minutes int, delay_minutes int, is_on_time boolean, "
                       "fuel_consumed_liters decimal(10,2)",
    "vehicle_service_attributes": "vehicle_id bigint, acquisition_date date, age_months int, "
                                  "last_maintenance_date date",
    "date_dimension": "date_key int, full_date date, day_of_week int, day_name string, day_of_month int, "
                      "day_of_year int, week_of_year int, month_num int, month_name string, quarter int, "
                      "year int, is_weekend boolean, is_holiday boolean, holiday_name string, "
                      "fiscal_quarter int, fiscal_year int",
    "driver_dimension": "driver_key bigint, driver_id bigint, employee_code string, full_name string, "
                        "license_number string, license_expiry date, phone string, hire_date date, "
                        "experience_months int, status string, performance_category string, valid_from date, "
                        "valid_to date, is_current boolean",
    "route_dimension": "route_key bigint, route_id bigint, route_code string, origin_city string, "
                       "destination_city string, distance_km decimal(10,2), "
                       "estimated_duration_hours decimal(5,2), toll_cost decimal(10,2), "
                       "difficulty_level string, route_type string",
    "etl_batch_load": "batch_id bigint, records_extracted bigint, records_transformed bigint, "
                      "records_loaded bigint, errors int",
    "incremental_delivery_load": "delivery_id bigint, trip_id bigint, delay_minutes int, is_on_time boolean, "
                                 "deliveries_per_hour decimal(5,2), cost_per_delivery decimal(10,2), "
                                 "revenue_per_delivery decimal(10,2)",
    "raw_feed_landing": "load_id bigint, load_timestamp timestamp_ntz, delivery_id bigint, "
                        "tracking_number string, event string, event_ts timestamp_ntz, "
                        "package_weight_kg decimal(10,2), signature boolean, device_id string, raw_data string",
    "latest_delivery_scan": "delivery_id bigint, last_event string, last_event_ts timestamp_ntz, "
                            "last_load_id bigint, scan_count bigint, first_load_timestamp timestamp_ntz",
    "delivery_extract": "delivery_id bigint, tracking_number string, customer_name string, "
                        "delivery_address string, package_weight_kg decimal(10,2), "
                        "scheduled_datetime timestamp_ntz, delivered_datetime timestamp_ntz, "
                        "delivery_status string, recipient_signature boolean, trip_id bigint, "
                        "fuel_consumed_liters decimal(10,2), departure_datetime timestamp_ntz, "
                        "arrival_datetime timestamp_ntz, vehicle_id bigint, license_plate string, "
                        "vehicle_type string, capacity_kg decimal(10,2), fuel_type string, driver_id bigint, "
                        "employee_code string, full_name string, route_id bigint, route_code string, "
                        "origin_city string, destination_city string, distance_km decimal(10,2), "
                        "toll_cost decimal(10,2)",
    "delivery_kpis": "delivery_id bigint, trip_id bigint, deliveries_in_trip bigint, "
                     "delivery_time_minutes double, delay_minutes double, is_on_time boolean, "
                     "trip_duration_hours double, deliveries_per_hour double, "
                     "fuel_efficiency_km_per_liter double, cost_per_delivery double, "
                     "revenue_per_delivery double, date_key int, scheduled_time_key int",
    "fact_load": "delivery_key bigint, date_key int, scheduled_time_key int, delivered_time_key int, "
                 "vehicle_key bigint, driver_key bigint, route_key bigint, customer_key bigint, "
                 "delivery_id bigint, trip_id bigint, tracking_number string, package_weight_kg decimal(10,2), "
                 "distance_km decimal(10,2), fuel_consumed_liters decimal(10,2), delivery_time_minutes int, "
                 "delay_minutes int, deliveries_per_hour decimal(5,2), "
                 "fuel_efficiency_km_per_liter decimal(5,2), cost_per_delivery decimal(10,2), "
                 "revenue_per_delivery decimal(10,2), is_on_time boolean, is_damaged boolean, "
                 "has_signature boolean, delivery_status string, etl_batch_id bigint, "
                 "etl_timestamp timestamp_ntz",
    "batch_summary": "batch_id bigint, report_date date, total_deliveries bigint, "
                     "avg_delay_minutes decimal(10,2), total_revenue decimal(15,2), "
                     "fuel_efficiency_avg decimal(10,2)",
    "daily_delivery_performance": "date_key int, total_deliveries bigint, on_time_deliveries bigint, "
                                  "avg_delay_minutes decimal(10,2), total_revenue decimal(15,2), "
                                  "fuel_efficiency_avg decimal(10,2)",
    "missing_tracking": "delivery_id bigint, tracking_number string",
    "constraint_audit": "constraint_name string, table_name string, kind string, violations bigint",
    "validation_report": "check_name string, violations bigint, passed boolean",
    "dataset_summary": "generation_date timestamp_ntz, total_records bigint, vehicles bigint, drivers bigint, "
                       "routes bigint, trips bigint, deliveries bigint, maintenance bigint, "
                       "validations_passed boolean",
    "table_statistics": "table_name string, column_name string, row_count bigint, null_count bigint, "
                        "distinct_count bigint, min_value string, max_value string",
    "source_table_counts": "tabla string, cantidad bigint",
    "delivery_quarantine": "delivery_id bigint, accepted boolean, reason string",
    "vehicle_activity": "vehicle_id bigint, vehicle_type string, trip_count bigint, first_trip timestamp_ntz, "
                        "last_trip timestamp_ntz",
    "deliveries_per_trip_stats": "avg_deliveries double, min_deliveries bigint, max_deliveries bigint",
    "distinct_customer_cities": "customer_name string, destination_city string",
    "completed_trip_activity": "dimension string, member_id bigint, trip_count bigint, "
                               "first_departure timestamp_ntz, last_departure timestamp_ntz",
    "deliveries_by_schedule_day": "schedule_date date, delivered_count bigint",
    "deliveries_by_schedule_hour": "schedule_hour int, delivered_count bigint",
    "maintenance_cost": "vehicle_id bigint, service_count bigint, total_cost decimal(20,2), avg_cost double",
    "licence_exposure": "driver_id bigint, employee_code string, license_expiry date, trip_count bigint",
    "route_fuel": "route_id bigint, trip_count bigint, total_fuel_liters decimal(20,2), "
                  "total_km decimal(20,2), liters_per_100km double",
    "occupancy_distribution": "rango_ocupacion string, cantidad_viajes bigint, porcentaje decimal(5,2)",
    "completed_trip_destinations": "trip_id bigint, departure_datetime timestamp_ntz, "
                                   "arrival_datetime timestamp_ntz, total_weight_kg decimal(10,2), "
                                   "destination_city string",
    "city_pair_distance": "route_id bigint, origin_city string, destination_city string, "
                          "pair_distance_km int, from_table boolean",
    "capped_deliveries": "delivery_id bigint, trip_id bigint, position int",
    "distinct_vehicle_tuples": "vehicle_id bigint, license_plate string, vehicle_type string, "
                               "capacity_kg decimal(10,2), fuel_type string",
    "late_delivery_alerts": "delivery_id bigint, trip_id bigint, scheduled_datetime timestamp_ntz, "
                            "delivered_datetime timestamp_ntz, delay_minutes double",
    "stream_scan_validation": "load_id bigint, delivery_id bigint, status string",
    "hourly_scan_counts": "window_start timestamp_ntz, window_end timestamp_ntz, event string, scans bigint",
    "delay_quantiles_by_route": "route_id bigint, delivered bigint, p50_delay double, p90_delay double",
    "approx_daily_customers": "schedule_date date, deliveries bigint, approx_customers bigint",
    "trip_eta_model": "trip_id bigint, predicted_hours double, predicted_arrival timestamp_ntz",
    "weighted_assign": "vehicle_id bigint, category string",
    "expand_deliveries": "trip_id bigint, stop_index int, stop_count int, scheduled_datetime timestamp_ntz",
    "clamp_to_trip": "delivery_id bigint, trip_id bigint, delivered_datetime timestamp_ntz, "
                     "delivery_status string, recipient_signature boolean",
    "allocate_weight": "delivery_id bigint, trip_id bigint, allocated_kg double",
    "schedule_maintenance": "vehicle_id bigint, service_index int, maintenance_date date, "
                            "maintenance_type string, cost decimal(10,2), next_maintenance_date date",
    "resolve_dimension_keys": "delivery_id bigint, vehicle_id bigint, driver_id bigint, route_id bigint, "
                              "customer_name string, vehicle_key bigint, driver_key bigint, route_key bigint, "
                              "customer_key bigint",
    "write_clustered_deliveries": DELIVERY_COLUMNS,
    "orphan_trips": "trip_id bigint, vehicle_id bigint",
    "orphan_deliveries": "delivery_id bigint, trip_id bigint",
    "reversed_trips": "trip_id bigint, departure_datetime timestamp_ntz, arrival_datetime timestamp_ntz",
    "overweight_trips": "trip_id bigint, vehicle_id bigint, total_weight_kg decimal(10,2), "
                        "capacity_kg decimal(10,2)",
    "impossible_deliveries": "delivery_id bigint, trip_id bigint, delivered_datetime timestamp_ntz, "
                             "departure_datetime timestamp_ntz",
    "driver_scorecard": "driver_id bigint, deliveries bigint, delivered bigint, on_time_rate double, "
                        "avg_delay_minutes double, total_revenue double, avg_fuel_efficiency double",
    "route_profitability": "route_id bigint, deliveries bigint, trips bigint, revenue double, cost double, "
                           "margin double, margin_per_delivery double",
    "vehicle_utilization_monthly": "vehicle_id bigint, month date, trips bigint, total_km decimal(20,2), "
                                   "total_hours double, avg_occupancy_pct double",
    "customer_activity": "customer_name string, total_deliveries bigint, delivered bigint, "
                         "first_scheduled_date date, last_scheduled_date date, total_weight_kg decimal(20,2)",
    "maintenance_due": "vehicle_id bigint, last_maintenance_date date, next_maintenance_date date, "
                       "days_overdue int, is_overdue boolean",
    "monthly_city_punctuality": "destination_city string, month date, delivered bigint, on_time bigint, "
                                "on_time_rate double, avg_delay_minutes double",
    "fuel_outlier_trips": "trip_id bigint, route_id bigint, liters_per_km double",
    "trip_weight_reconciliation": "trip_id bigint, delivery_count bigint, package_total_kg decimal(20,2), "
                                  "total_weight_kg decimal(10,2), ratio double",
}


def _columns(df) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_columns_and_types(spark, sf0001, name):
    assert _columns(getattr(jobs, name)(spark, sf0001)) == EXPECTED[name]
