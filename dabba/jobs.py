"""Every job by name, for the command line."""

from __future__ import annotations

from dabba.plans import approx, business, consumer, customers, drivers, feed, groups, models, producer, quality, refunds, settlements, topics_health
from dabba.streaming import jobs as streams
from dabba.streaming.lag import stream_consumer_lag
from dabba.streaming.publish import stream_publish_lifecycles
from dabba.streaming.service import run_order_events

JOBS = {
    # Producer: order feed to events and topics.
    "stamp_envelope": producer.stamp_envelope,
    "order_placed_events": producer.order_placed_events,
    "payment_done_events": producer.payment_done_events,
    "driver_assigned_events": producer.driver_assigned_events,
    "order_delivered_events": producer.order_delivered_events,
    "rating_given_events": producer.rating_given_events,
    "order_lifecycle": producer.order_lifecycle,
    "route_landed_events": producer.route_landed_events,
    "encode_landed_events": producer.encode_landed_events,
    "publish_routed": producer.publish_routed,
    "publish_fixed_topic": producer.publish_fixed_topic,
    "publish_order_lifecycles": producer.publish_order_lifecycles,
    "run_order_events": run_order_events,
    # Consumer: topics to typed events.
    "decode_records": consumer.decode_records,
    "decode_records_variant": consumer.decode_records_variant,
    "split_errors": consumer.split_errors_job,
    "received_records": consumer.received_records,
    "subscribe_topics": consumer.subscribe_topics,
    "replay_topic_time_range": consumer.replay_topic_time_range,
    "consume_orders_topic": consumer.consume_orders_topic,
    "run_consumer_groups": groups.run_consumer_groups,
    "reroute_misplaced_records": groups.reroute_misplaced_records,
    "land_topic_events": streams.land_topic_events,
    # Order feed.
    "upsert_order_feed": feed.upsert_order_feed,
    "validate_order_feed": feed.validate_order_feed,
    "order_feed_history": feed.order_feed_history,
    # Landed-event quality.
    "dedupe_events": quality.dedupe_landed_events,
    "lifecycle_completeness": quality.lifecycle_completeness,
    "lifecycle_invariant_violations": quality.lifecycle_invariant_violations,
    "late_event_report": quality.late_event_report,
    "ingest_lag_stats": quality.ingest_lag_stats,
    "backfill_user_ids": quality.backfill_user_ids,
    "order_timeline": quality.order_timeline,
    "order_summary": quality.order_summary,
    "hot_key_report": quality.hot_key_report,
    "order_id_collisions": quality.order_id_collisions,
    # Business reports.
    "revenue_by_city_day": business.revenue_by_city_day,
    "revenue_by_restaurant": business.revenue_by_restaurant,
    "top_restaurants_by_city": business.top_restaurants_by_city,
    "payment_reconciliation": business.payment_reconciliation,
    "payment_method_mix": business.payment_method_mix,
    "dish_popularity": business.dish_popularity,
    "dish_pairs": business.dish_pairs,
    "funnel_by_city_day": business.funnel_by_city_day,
    "step_latency_stats": business.step_latency_stats,
    "rolling_revenue_7d": business.rolling_revenue_7d,
    "hourly_order_volume": business.hourly_order_volume,
    "delivery_duration_stats": business.delivery_duration_stats,
    "delivery_sla_breaches": business.delivery_sla_breaches,
    "driver_performance": business.driver_performance,
    "driver_rank_by_city": business.driver_rank_by_city,
    "driver_peak_concurrency": business.driver_peak_concurrency,
    "restaurant_rating_stats": business.restaurant_rating_stats,
    "rating_distribution": business.rating_distribution,
    "customer_lifetime_stats": business.customer_lifetime_stats,
    "cohort_retention": business.cohort_retention,
    "restaurant_dispatch_wait": business.restaurant_dispatch_wait,
    "restaurant_cancellation_rate": business.restaurant_cancellation_rate,
    "driver_coverage_by_city_hour": drivers.driver_coverage_by_city_hour,
    "driver_utilisation": drivers.driver_utilisation,
    "refunds_due": refunds.refunds_due,
    "time_to_next_order": customers.time_to_next_order,
    "double_submitted_orders": customers.double_submitted_orders,
    "erase_inactive_customers": customers.erase_inactive_customers,
    "restaurant_settlements": settlements.restaurant_settlements,
    # Topic health.
    "delivery_report": topics_health.delivery_report,
    "compact_topic_by_key": topics_health.compact_topic_by_key,
    "topic_throughput": topics_health.topic_throughput,
    "duplicate_record_report": topics_health.duplicate_record_report,
    "offset_gap_report": topics_health.offset_gap_report,
    "consumer_lag": topics_health.consumer_lag,
    "resume_consumer_from_commits": topics_health.resume_consumer_from_commits,
    "quarantine_summary": topics_health.quarantine_summary,
    "unknown_event_types": topics_health.unknown_event_types,
    "schema_drift_fields": topics_health.schema_drift_fields,
    # Streaming.
    "stream_publish_lifecycles": stream_publish_lifecycles,
    "stream_land_events": streams.stream_land_events,
    "stream_windowed_order_counts": streams.stream_windowed_order_counts,
    "stream_revenue_by_city": streams.stream_revenue_by_city,
    "stream_join_orders_payments": streams.stream_join_orders_payments,
    "stream_payment_timeout_alerts": streams.stream_payment_timeout_alerts,
    "stream_delivery_sla_alerts": streams.stream_delivery_sla_alerts,
    "stream_order_status": streams.stream_order_status,
    "stream_restaurant_ratings": streams.stream_restaurant_ratings,
    "stream_consumer_lag": stream_consumer_lag,
    # Approximate reports and models.
    "approx_distinct_users_by_city_day": approx.approx_distinct_users_by_city_day,
    "approx_delivery_quantiles": approx.approx_delivery_quantiles,
    "approx_top_dishes": approx.approx_top_dishes,
    "delivery_time_model": models.delivery_time_model,
    "rating_model": models.rating_model,
    "customer_churn_model": models.customer_churn_model,
    "user_segments": models.user_segments,
    "dish_recommendations": models.dish_recommendations,
    "order_volume_forecast": models.order_volume_forecast,
}
