"""Registry of all jobs, keyed by name."""

from staylens.jobs.alternatives.catalogue import (
    alternatives_for_all_listings,
    recommendation_exposure_rank,
)
from staylens.jobs.alternatives.evaluation import (
    alternatives_backtest,
    stale_alternatives_audit,
)
from staylens.jobs.alternatives.requests import (
    alternative_listings_batch,
    city_unmet_requests,
    listings_within_radius,
    request_validation,
)
from staylens.jobs.alternatives.single import (
    alternative_listings,
    alternatives_map_export,
    anchor_listing_export,
)
from staylens.jobs.amenities.offering import (
    amenity_bundles,
    amenity_price_premium,
    approx_amenity_matches,
    listing_amenities,
)
from staylens.jobs.guests.bookings import (
    guest_bookings,
    guest_spend,
    top_guests_by_city,
    top_spending_guest,
)
from staylens.jobs.guests.co_bookings import co_booked_listings
from staylens.jobs.guests.trends import approx_city_guest_counts, city_booking_trend
from staylens.jobs.hosts.blocked_nights import blocked_night_detection
from staylens.jobs.hosts.dominance import approx_dominant_hosts
from staylens.jobs.hosts.income import (
    host_income,
    host_income_concentration,
    top_hosts_by_income,
)
from staylens.jobs.hosts.networks import repeat_guest_networks
from staylens.jobs.hosts.portfolios import (
    host_portfolio_audit,
    listings_per_host,
    multi_listing_host_pct,
)
from staylens.jobs.ingest.files import (
    file_load_audit,
    load_delivery,
    scan_calendar,
    scan_labels,
    scan_listings,
    scan_reviews,
)
from staylens.jobs.ingest.samples import sample_linked_tables, sample_listings
from staylens.jobs.ingest.tables import clean_listings, scan_geojson
from staylens.jobs.markets.cities import (
    city_annual_spend,
    city_avg_price,
    city_avg_reviews,
    city_count,
    city_market_summary,
    city_names,
    city_nights_booked,
    city_room_type_avg_price,
)
from staylens.jobs.markets.maps import listing_hotspots, map_grid_summary
from staylens.jobs.markets.occupancy import (
    booked_stay_lengths,
    city_monthly_occupancy,
    demand_estimate_comparison,
    sampled_city_booked_nights,
)
from staylens.jobs.markets.prices import (
    approx_city_price_quantiles,
    nearest_comparables,
    price_outliers,
)
from staylens.jobs.models.labels import neighbourhood_classifier
from staylens.jobs.models.occupancy import occupancy_forecast
from staylens.jobs.models.outlines import infer_neighbourhood_outlines
from staylens.jobs.models.pricing import price_model
from staylens.jobs.models.segments import listing_segments
from staylens.jobs.models.suggestions import guest_recommendations
from staylens.jobs.neighbourhoods.accuracy import (
    assignment_accuracy,
    neighbourhood_confusion,
)
from staylens.jobs.neighbourhoods.assignment import (
    assign_neighbourhoods,
    nearest_neighbourhood_fallback,
    overlapping_boundaries,
)
from staylens.jobs.neighbourhoods.export import neighbourhood_map_export
from staylens.jobs.neighbourhoods.profiles import (
    neighbourhood_amenities,
    neighbourhood_distinctive_amenities,
    neighbourhood_market_summary,
    top_hosts_by_neighbourhood,
)
from staylens.jobs.neighbourhoods.repair import repair_boundaries
from staylens.jobs.quality.duplicates import duplicate_listing_groups
from staylens.jobs.quality.keys import key_integrity_audit
from staylens.jobs.quality.profiles import (
    approx_column_distinct_counts,
    column_distinct_counts,
    listing_quality_profile,
)
from staylens.jobs.quality.spellings import city_spelling_variants
from staylens.jobs.reports import run_all_reports
from staylens.jobs.updates.history import city_cancellations, listing_price_history
from staylens.jobs.updates.upserts import calendar_upsert, listings_upsert
from staylens.streaming.files import stream_listing_files
from staylens.streaming.requests import stream_alternatives
from staylens.streaming.reviews import stream_city_monthly_bookings, stream_top_guests
from staylens.streaming.sightings import (
    stream_city_avg_price,
    stream_host_income,
    stream_neighbourhood_assignment,
)

# These jobs fail if the output directory already exists.
ONE_OFF_JOBS = (
    scan_listings,
    scan_reviews,
    scan_calendar,
    scan_labels,
    file_load_audit,
    load_delivery,
    sample_listings,
    sample_linked_tables,
    clean_listings,
    scan_geojson,
    duplicate_listing_groups,
    key_integrity_audit,
    column_distinct_counts,
    approx_column_distinct_counts,
    listing_quality_profile,
    city_spelling_variants,
    city_count,
    city_names,
    city_avg_price,
    city_room_type_avg_price,
    city_avg_reviews,
    city_nights_booked,
    city_annual_spend,
    city_market_summary,
    map_grid_summary,
    listing_hotspots,
    city_monthly_occupancy,
    booked_stay_lengths,
    demand_estimate_comparison,
    sampled_city_booked_nights,
    price_outliers,
    approx_city_price_quantiles,
    nearest_comparables,
    blocked_night_detection,
    approx_dominant_hosts,
    host_income,
    top_hosts_by_income,
    host_income_concentration,
    repeat_guest_networks,
    listings_per_host,
    multi_listing_host_pct,
    host_portfolio_audit,
    guest_bookings,
    top_guests_by_city,
    guest_spend,
    top_spending_guest,
    co_booked_listings,
    city_booking_trend,
    approx_city_guest_counts,
    listing_amenities,
    amenity_price_premium,
    amenity_bundles,
    approx_amenity_matches,
    assignment_accuracy,
    neighbourhood_confusion,
    assign_neighbourhoods,
    nearest_neighbourhood_fallback,
    overlapping_boundaries,
    neighbourhood_amenities,
    neighbourhood_distinctive_amenities,
    neighbourhood_market_summary,
    top_hosts_by_neighbourhood,
    repair_boundaries,
    neighbourhood_map_export,
    alternatives_for_all_listings,
    recommendation_exposure_rank,
    request_validation,
    listings_within_radius,
    alternative_listings_batch,
    city_unmet_requests,
    alternative_listings,
    alternatives_map_export,
    anchor_listing_export,
    stale_alternatives_audit,
    alternatives_backtest,
    neighbourhood_classifier,
    occupancy_forecast,
    infer_neighbourhood_outlines,
    price_model,
    listing_segments,
    guest_recommendations,
    listing_price_history,
    city_cancellations,
)

# These jobs resume from the existing contents of the output directory.
RESUMABLE_JOBS = (
    run_all_reports,
    listings_upsert,
    calendar_upsert,
    stream_listing_files,
    stream_alternatives,
    stream_city_monthly_bookings,
    stream_top_guests,
    stream_host_income,
    stream_city_avg_price,
    stream_neighbourhood_assignment,
)

JOBS = {job.__name__: job for job in ONE_OFF_JOBS + RESUMABLE_JOBS}
