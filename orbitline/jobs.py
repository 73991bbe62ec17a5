"""Registry of report jobs by name, for the command line and for tests.

Every job is a function ``(spark, catalog_dir, **params) -> DataFrame``.
"""

from __future__ import annotations

from .sources import snapshot
from .streaming import key_dates as streaming_key_dates
from .plans import capability, catalog, country, coverage, inventory, key_dates, platforms, publish, timeline

JOBS = {
    # loading and writing
    "catalog_snapshot_load": snapshot.catalog_snapshot_load,
    "sink_partitioned_reports": catalog.sink_partitioned_reports,
    "publish_reports": publish.publish_reports,
    "key_dates_stream_first": streaming_key_dates.key_dates_stream_first,
    # key dates
    "key_dates_first": key_dates.key_dates_first,
    "system_key_dates_first": key_dates.system_key_dates_first,
    "key_date_revision_counts": key_dates.key_date_revision_counts,
    "eol_revisions": key_dates.eol_revisions,
    "inverted_lifetimes": key_dates.inverted_lifetimes,
    "platform_year_expansion": key_dates.platform_year_expansion,
    "key_date_parse_audit": key_dates.key_date_parse_audit,
    "exclude_listed_pairs": key_dates.exclude_listed_pairs,
    # platforms
    "platform_clean_names": platforms.platform_clean_names,
    "platform_countries": platforms.platform_countries,
    "platform_owner_labels": platforms.platform_owner_labels,
    "platform_distinct_agencies": platforms.platform_distinct_agencies,
    "platform_org_ranks": platforms.platform_org_ranks,
    "platforms_without_owner": platforms.platforms_without_owner,
    "platform_orbit_code": platforms.platform_orbit_code,
    "platform_orbit_description": platforms.platform_orbit_description,
    "orbit_type_values": platforms.orbit_type_values,
    "platform_sensor_classes": platforms.platform_sensor_classes,
    "platform_plan_slots": platforms.platform_plan_slots,
    "platform_status_attributes": platforms.platform_status_attributes,
    "platform_profile": platforms.platform_profile,
    # catalog
    "catalog_wide": catalog.catalog_wide,
    "network_system_membership": catalog.network_system_membership,
    "network_summary": catalog.network_summary,
    "orphan_references": catalog.orphan_references,
    "duplicate_row_audit": catalog.duplicate_row_audit,
    "affiliation_spelling_audit": catalog.affiliation_spelling_audit,
    "shared_platforms": catalog.shared_platforms,
    "joint_mission_clusters": catalog.joint_mission_clusters,
    # coverage timelines
    "sensor_platform_lifetimes": timeline.sensor_platform_lifetimes,
    "timeline_by_orbit": timeline.timeline_by_orbit,
    "timeline_by_launch": timeline.timeline_by_launch,
    "timeline_by_orbit_name": timeline.timeline_by_orbit_name,
    "timeline_by_name": timeline.timeline_by_name,
    "timeline_unbucketed": timeline.timeline_unbucketed,
    "timeline_all_sensors": timeline.timeline_all_sensors,
    "timeline_cell_colors": timeline.timeline_cell_colors,
    "sensor_index": timeline.sensor_index,
    "sensor_by_rank": timeline.sensor_by_rank,
    "sensor_year_counts": timeline.sensor_year_counts,
    "single_platform_years": timeline.single_platform_years,
    "successor_handovers": timeline.successor_handovers,
    "sun_synchronous_plane_gaps": timeline.sun_synchronous_plane_gaps,
    "dashboard_timelines": timeline.dashboard_timelines,
    "geostationary_ring_gaps": coverage.geostationary_ring_gaps,
    "coverage_gap_runs": coverage.coverage_gap_runs,
    "timeline_revision_impact": coverage.timeline_revision_impact,
    "owner_withdrawal_impact": coverage.owner_withdrawal_impact,
    # capability
    "capability_matrix": capability.capability_matrix,
    "capability_summary": capability.capability_summary,
    "sensor_presence_matrix": capability.sensor_presence_matrix,
    "satellite_identity_audit": capability.satellite_identity_audit,
    "sensor_class_spelling_audit": capability.sensor_class_spelling_audit,
    # country
    "country_fleet": country.country_fleet,
    "country_timeline": country.country_timeline,
    "country_timeline_colors": country.country_timeline_colors,
    "fleet_totals": country.fleet_totals,
    "country_platform_counts": country.country_platform_counts,
    "country_sensor_coverage": country.country_sensor_coverage,
    "owner_fleet_summary": country.owner_fleet_summary,
    "platform_activity_by_year": country.platform_activity_by_year,
    # partner inventory
    "instrument_labels": inventory.instrument_labels,
    "element_org_paths": inventory.element_org_paths,
    "system_owner_lists": inventory.system_owner_lists,
    "element_usage": inventory.element_usage,
    "platform_instruments": inventory.platform_instruments,
    "platform_inherited_fields": inventory.platform_inherited_fields,
    "instrument_overrides": inventory.instrument_overrides,
    "inventory_instruments": inventory.inventory_instruments,
    "inventory_systems": inventory.inventory_systems,
    "inventory_platforms": inventory.inventory_platforms,
    "mission_inventory": inventory.mission_inventory,
    "inventory_date_conflicts": inventory.inventory_date_conflicts,
}
