"""Registry of all queries and jobs exposed by the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tapledger.plans.attribution.activations import (
    attribute_activations,
    attribute_cleaned_values,
    attribute_first_click,
    attribute_unknown_payments,
    attribute_within_app,
    attribute_without_lookback,
)
from tapledger.plans.attribution.conversion import (
    click_conversion_by_plan,
    click_to_activation_delay,
)
from tapledger.plans.attribution.history import (
    reattribute_history,
    reengagement_attribution,
)
from tapledger.plans.attribution.markov import markov_channel_credit
from tapledger.plans.attribution.postbacks import conversion_postbacks
from tapledger.plans.attribution.probabilistic import probabilistic_attribution
from tapledger.plans.attribution.shared_credit import (
    contested_activations,
    multi_touch_credit,
)
from tapledger.plans.attribution.tuning import lookback_comparison, match_key_coverage
from tapledger.plans.audits.clicks import audit_click_values
from tapledger.plans.audits.devices import (
    activations_without_launch,
    audit_device_cache,
    audit_event_logs,
)
from tapledger.plans.audits.statistics import (
    reconcile_base_stats,
    reconcile_pay_stats,
    reconcile_retention_stats,
)
from tapledger.plans.estimates.audiences import (
    approx_active_devices,
    approx_channel_overlap,
)
from tapledger.plans.estimates.spending import approx_payer_value_quantiles
from tapledger.plans.estimates.traffic import (
    approx_heavy_addresses,
    approx_known_device_filter,
)
from tapledger.plans.fraud.bursts import activation_bursts, repeated_clicks
from tapledger.plans.fraud.identities import (
    device_farm_core,
    identity_clusters,
    shared_identifiers,
)
from tapledger.plans.ingest.decoding import (
    dead_letter_messages,
    decode_messages,
    route_events,
)
from tapledger.plans.ingest.delivery import (
    late_arrival_report,
    payload_field_profile,
    resent_events,
)
from tapledger.plans.ingest.repair import repair_dead_letters
from tapledger.plans.jobs.folders import backfill_job, roll_over_job
from tapledger.plans.jobs.maintenance import (
    archive_event_logs,
    hash_identifiers,
    rebuild_statistics,
    repair_device_cache,
)
from tapledger.plans.jobs.topics import (
    launch_job,
    payment_job,
    registration_job,
    retention_job,
    upsert_device_cache,
    write_android_logs,
    write_ios_logs,
)
from tapledger.plans.lifecycle.devices import classify_devices, known_devices
from tapledger.plans.lifecycle.events import (
    base_stats_change_set,
    enrich_events,
    late_data_restatement,
    unattributed_events,
)
from tapledger.plans.lifecycle.returning import recognize_returning_phones
from tapledger.plans.models.churn import predict_churn
from tapledger.plans.models.clicks import predict_click_conversion
from tapledger.plans.models.curves import fit_retention_curve, forecast_cohort_revenue
from tapledger.plans.models.segments import segment_devices
from tapledger.plans.models.spending import predict_device_revenue, predict_payer
from tapledger.plans.reports.campaigns import (
    channel_daily_report,
    conversion_funnel,
    plan_scorecard,
    running_plan_totals,
)
from tapledger.plans.reports.cohorts import ltv_curve, retention_rate, rolling_retention
from tapledger.plans.reports.engagement import (
    active_devices,
    device_profiles,
    launch_gaps,
    weekly_growth_accounting,
)
from tapledger.plans.reports.overlap import cross_app_overlap
from tapledger.plans.reports.revenue import daily_monetization, top_payers
from tapledger.streaming.activity import stream_hourly_activity, stream_running_totals
from tapledger.streaming.clicks import stream_click_attribution
from tapledger.streaming.devices import stream_device_state, stream_retention
from tapledger.streaming.ingest import stream_dedup_events, stream_ingest_job
from tapledger.streaming.live import live_service_job
from tapledger.streaming.pending import stream_pending_events
from tapledger.streaming.service import stream_attribution_job

AREAS: dict[str, tuple[Callable[..., DataFrame], ...]] = {
    "ingest": (
        decode_messages,
        dead_letter_messages,
        repair_dead_letters,
        route_events,
        resent_events,
        payload_field_profile,
        late_arrival_report,
    ),
    "lifecycle": (
        known_devices,
        classify_devices,
        recognize_returning_phones,
        enrich_events,
        unattributed_events,
        base_stats_change_set,
        late_data_restatement,
    ),
    "jobs": (
        launch_job,
        registration_job,
        retention_job,
        payment_job,
        upsert_device_cache,
        write_android_logs,
        write_ios_logs,
        backfill_job,
        roll_over_job,
        hash_identifiers,
        repair_device_cache,
        rebuild_statistics,
        archive_event_logs,
    ),
    "attribution": (
        attribute_activations,
        attribute_without_lookback,
        attribute_first_click,
        attribute_within_app,
        attribute_cleaned_values,
        attribute_unknown_payments,
        click_conversion_by_plan,
        click_to_activation_delay,
        reattribute_history,
        reengagement_attribution,
        conversion_postbacks,
        markov_channel_credit,
        probabilistic_attribution,
        multi_touch_credit,
        contested_activations,
        lookback_comparison,
        match_key_coverage,
    ),
    "audits": (
        activations_without_launch,
        audit_device_cache,
        audit_event_logs,
        audit_click_values,
        reconcile_base_stats,
        reconcile_retention_stats,
        reconcile_pay_stats,
    ),
    "reports": (
        running_plan_totals,
        channel_daily_report,
        plan_scorecard,
        conversion_funnel,
        retention_rate,
        ltv_curve,
        rolling_retention,
        active_devices,
        weekly_growth_accounting,
        launch_gaps,
        device_profiles,
        cross_app_overlap,
        daily_monetization,
        top_payers,
    ),
    "fraud": (
        activation_bursts,
        repeated_clicks,
        shared_identifiers,
        identity_clusters,
        device_farm_core,
    ),
    "estimates": (
        approx_active_devices,
        approx_channel_overlap,
        approx_payer_value_quantiles,
        approx_heavy_addresses,
        approx_known_device_filter,
    ),
    "models": (
        predict_churn,
        predict_click_conversion,
        fit_retention_curve,
        forecast_cohort_revenue,
        segment_devices,
        predict_payer,
        predict_device_revenue,
    ),
    "streaming": (
        stream_running_totals,
        stream_hourly_activity,
        stream_click_attribution,
        stream_device_state,
        stream_retention,
        stream_ingest_job,
        stream_dedup_events,
        live_service_job,
        stream_pending_events,
        stream_attribution_job,
    ),
}

QUERIES = {query.__name__: query for area in AREAS.values() for query in area}
