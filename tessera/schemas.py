"""One registry of every schema in the lakehouse.

Topic payloads are parsed against fixed, all-nullable schemas; times travel as
text and are parsed separately so that near-miss formats can be handled
explicitly. Table schemas are the declared column lists of each layer.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
}


def ddl(schema: str) -> T.StructType:
    """A nullable StructType from a flat ``name type, ...`` list of simple types."""
    fields = []
    for part in schema.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# The envelope of a message-bus record, as a Kafka source delivers it.
TOPIC_RECORD = ddl(
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

# Topic names of the five producers and of the late-data session stream.
USER_EVENTS_TOPIC = "user-events"
WEATHER_TOPIC = "weather-data"
PRODUCTS_TOPIC = "products"
API_LOGS_TOPIC = "api-logs"
USER_POSTS_TOPIC = "user-posts"
SESSION_TOPICS = ("user_events", "late_events")

# Payload schemas: time fields are read as text (see functions.parse_loose_time).
USER_EVENT_PAYLOAD = ddl(
    "event_id string, user_id string, event_type string, product_id string, event_timestamp string"
)
WEATHER_PAYLOAD = ddl(
    "location_id string, weather_condition string, temperature double, wind_speed double, "
    "data_delay_hours int, observation_time string"
)
PRODUCT_PAYLOAD = ddl(
    "product_id int, title string, price double, category string, rating_score double, "
    "rating_count int, ingestion_date string"
)
API_LOG_PAYLOAD = ddl(
    "log_id string, api_source string, response_time_ms int, success_flag boolean, call_timestamp string"
)
USER_POST_PAYLOAD = ddl("post_id int, user_id int, title string, created_timestamp string")
SESSION_EVENT_PAYLOAD = ddl(
    "event_id string, user_id string, event_type string, product_id string, event_timestamp string, "
    "value double, session_id string"
)

# Bronze tables: the typed payload plus the ingestion stamp.
BRONZE = {
    "bronze_user_events": ddl(
        "event_id string, user_id string, event_type string, product_id string, "
        "event_timestamp timestamp, ingestion_timestamp timestamp"
    ),
    "bronze_products": ddl(
        "product_id int, title string, price double, category string, rating_score double, "
        "rating_count int, ingestion_date date, ingestion_timestamp timestamp"
    ),
    "bronze_weather_data": ddl(
        "location_id string, weather_condition string, temperature double, wind_speed double, "
        "data_delay_hours int, observation_time timestamp, ingestion_timestamp timestamp"
    ),
    "bronze_api_logs": ddl(
        "log_id string, api_source string, response_time_ms int, success_flag boolean, "
        "call_timestamp timestamp, ingestion_timestamp timestamp"
    ),
    "bronze_user_posts": ddl(
        "post_id int, user_id int, title string, created_timestamp timestamp, ingestion_timestamp timestamp"
    ),
}

SILVER = {
    "silver_user_behavior": ddl(
        "user_id string, total_events bigint, unique_products_viewed bigint, avg_session_duration double, "
        "last_activity_date date, user_segment string, ingestion_timestamp timestamp"
    ),
    "silver_product_analytics": ddl(
        "product_id int, product_name string, category string, current_price double, avg_rating double, "
        "total_views bigint, total_purchases bigint, conversion_rate double, ingestion_timestamp timestamp"
    ),
    "silver_weather_impact": ddl(
        "location_id string, date date, avg_temperature double, delivery_delay_hours int, "
        "weather_category string, impact_score double, ingestion_timestamp timestamp"
    ),
    "silver_api_performance": ddl(
        "api_source string, date date, total_calls bigint, avg_response_time_ms double, success_rate double, "
        "error_count bigint, performance_grade string, ingestion_timestamp timestamp"
    ),
    "silver_product_performance": ddl(
        "product_key string, product_name string, category_std string, price_tier string, "
        "popularity_score double, quality_rating string, last_updated date, ingestion_timestamp timestamp"
    ),
}

GOLD = {
    "gold_customer_analytics": ddl(
        "customer_id string, customer_name string, total_orders bigint, total_spent double, "
        "avg_order_value double, favorite_category string, last_order_date date, customer_tier string, "
        "lifetime_value double, churn_risk_score double, ingestion_timestamp timestamp"
    ),
    "gold_daily_summary": ddl(
        "business_date date, total_revenue double, total_orders bigint, active_customers bigint, "
        "new_customers bigint, avg_order_value double, top_selling_category string, "
        "weather_impact_score double, api_performance_score double, overall_health_score double, "
        "ingestion_timestamp timestamp"
    ),
    "gold_product_performance": ddl(
        "product_id int, product_name string, category string, revenue_rank int, conversion_rank int, "
        "customer_satisfaction double, inventory_status string, price_optimization_score double, "
        "recommended_action string, ingestion_timestamp timestamp"
    ),
    "gold_executive_dashboard": ddl(
        "kpi_date date, revenue_growth_rate double, customer_acquisition_rate double, "
        "customer_retention_rate double, average_customer_lifetime_value double, profit_margin double, "
        "operational_efficiency_score double, customer_satisfaction_index double, "
        "market_share_estimate double, ingestion_timestamp timestamp"
    ),
    "gold_weather_correlation": ddl(
        "correlation_id string, location_id string, weather_condition string, avg_temperature double, "
        "sales_impact_percentage double, optimal_weather_score double, business_date date, "
        "ingestion_timestamp timestamp"
    ),
}

# Partitioned helper tables and their partition columns. A derived date column
# stands in for a day transform of a timestamp.
HELPER = {
    "bronze_product_performance": (ddl(
        "product_id string, product_name string, category string, rating double, price double, "
        "stock_quantity int, ingestion_timestamp timestamp, source_system string, data_quality_score double"
    ), ["category"]),
    "bronze_user_sessions": (ddl(
        "session_id string, user_id string, duration_minutes int, page_views int, converted boolean, "
        "session_start timestamp, ingestion_timestamp timestamp, source_system string, "
        "session_quality string, session_date date"
    ), ["session_date"]),
    "bronze_customer_behavior": (ddl(
        "user_id string, engagement_level string, avg_session_minutes int, monthly_purchases int, "
        "preferred_category string, first_activity timestamp, ingestion_timestamp timestamp, "
        "source_system string, profile_completeness double"
    ), ["engagement_level"]),
    "bronze_streaming_events": (ddl(
        "event_id string, user_id string, event_type string, product_id string, session_id string, "
        "event_timestamp timestamp, value double, processing_timestamp timestamp, "
        "ingestion_timestamp timestamp, source_system string, event_date date"
    ), ["event_date"]),
    "bronze_streaming_events_late": (ddl(
        "event_id string, user_id string, event_type string, product_id string, session_id string, "
        "event_timestamp timestamp, value double, processing_timestamp timestamp, "
        "ingestion_timestamp timestamp, arrival_delay_hours double, late_data_category string, "
        "requires_reprocessing boolean, event_date date"
    ), ["event_date"]),
}

CONTROL = {
    "reprocessing_queue": ddl(
        "event_date string, trigger_batch_id bigint, trigger_timestamp timestamp, reason string, "
        "processed boolean, processed_timestamp timestamp"
    ),
    "quality_audit_log": ddl(
        "timestamp string, dataset string, layer string, operation string, quality_score boolean, platform string"
    ),
    "customer_updates": ddl(
        "customer_id string, op string, customer_name string, email string, segment string, "
        "registration_date date, change_ts timestamp, change_seq bigint"
    ),
}

SILVER_TABLES = list(SILVER)
GOLD_TABLES = list(GOLD)
