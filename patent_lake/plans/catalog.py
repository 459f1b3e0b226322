"""Every job by name, for the command line and the test suite."""

from __future__ import annotations

from patent_lake.plans import (
    asset_jobs,
    cursor_jobs,
    detail_jobs,
    document_jobs,
    fetch_jobs,
    ods_jobs,
    rights_jobs,
    sync,
    typed_documents,
    warehouse_jobs,
    work_jobs,
)
from patent_lake.streaming import assets as asset_stream
from patent_lake.streaming import cursor as cursor_stream
from patent_lake.streaming import feed_sync

JOBS = {
    "records_since_cursor": cursor_jobs.records_since_cursor,
    "advance_cursor": cursor_jobs.advance_cursor,
    "cursor_history": cursor_jobs.cursor_history,
    "count_feed_matches": cursor_jobs.count_feed_matches,
    "feed_freshness": cursor_jobs.feed_freshness,
    "missed_late_records": cursor_jobs.missed_late_records,
    "cap_risk_days": cursor_jobs.cap_risk_days,
    "page_integrity_check": cursor_jobs.page_integrity_check,
    "plan_pages": cursor_jobs.plan_pages,
    "plan_page_errors": cursor_jobs.plan_page_errors,
    "sync_run_summary": cursor_jobs.sync_run_summary,
    "oldest_first_capped": cursor_jobs.oldest_first_capped,
    "page_slice": cursor_jobs.page_slice,
    "previous_day_key": cursor_jobs.previous_day_key_job,
    "build_search_requests": cursor_jobs.build_search_requests,
    "applicant_portfolio": warehouse_jobs.applicant_portfolio,
    "top_applicants": warehouse_jobs.top_applicants,
    "drone_term_match": warehouse_jobs.drone_term_match,
    "unmanned_aircraft_match": warehouse_jobs.unmanned_aircraft_match,
    "b64u_class_match": warehouse_jobs.b64u_class_match,
    "drone_topic_search": warehouse_jobs.drone_topic_search,
    "drone_patents_by_year": warehouse_jobs.drone_patents_by_year,
    "tokenize_text": warehouse_jobs.tokenize_text,
    "ipc_subclass_counts": warehouse_jobs.ipc_subclass_counts,
    "rows_to_documents": warehouse_jobs.rows_to_documents,
    "export_ods_delimited": ods_jobs.export_ods_delimited,
    "load_ods": ods_jobs.load_ods,
    "transfer_count_check": warehouse_jobs.transfer_count_check,
    "reconcile_ods_with_documents": warehouse_jobs.reconcile_ods_with_documents,
    "approx_distinct_applicants": document_jobs.approx_distinct_applicants,
    "duplicate_document_audit": document_jobs.duplicate_document_audit,
    "rights_status_history": document_jobs.rights_status_history,
    "dedupe_work_rows": work_jobs.dedupe_work_rows,
    "delete_finished_work_rows": work_jobs.delete_finished_work_rows,
    "work_status_summary": work_jobs.work_status_summary,
    "pending_work_by_month": work_jobs.pending_work_by_month,
    "derive_work_rows": work_jobs.derive_work_rows,
    "refresh_work_table": work_jobs.refresh_work_table,
    "rights_event_timeline": rights_jobs.rights_event_timeline,
    "patent_ownership_report": rights_jobs.patent_ownership_report,
    "detail_fetch_errors": detail_jobs.detail_fetch_errors,
    "latest_legal_event": detail_jobs.latest_legal_event,
    "enrich_catalog": detail_jobs.enrich_catalog,
    "enrich_legal": detail_jobs.enrich_legal,
    "asset_failure_summary": asset_jobs.asset_failure_summary,
    "retry_failed_assets": asset_jobs.retry_failed_assets,
    "duplicate_images": asset_jobs.duplicate_images,
    "feed_asset_download": asset_jobs.feed_asset_download,
    "publish_asset_tasks": asset_jobs.publish_asset_tasks,
    "export_images": asset_jobs.export_images,
    "paged_api_scan": fetch_jobs.paged_api_scan,
    "fetch_details_by_key": fetch_jobs.fetch_details_by_key,
    "converge_capped_sync": fetch_jobs.converge_capped_sync,
    "stream_cursor": cursor_stream.stream_cursor,
    "asset_stream": asset_stream.asset_stream,
    "deliver_synced_images": asset_stream.deliver_synced_images,
    "run_cursor_audit": cursor_jobs.run_cursor_audit,
    "typed_feed_documents": typed_documents.typed_feed_documents,
    "recover_failed_images": asset_stream.recover_failed_images,
    "stream_feed_sync": feed_sync.stream_feed_sync,
    "sync_patents": sync.sync_patents,
    "sync_transfers": sync.sync_transfers,
    "sync_transfer_records": sync.sync_transfer_records,
    "sync_pledges": sync.sync_pledges,
    "sync_pledge_records": sync.sync_pledge_records,
    "sync_licences": sync.sync_licences,
    "sync_licence_records": sync.sync_licence_records,
    "sync_legal_status": sync.sync_legal_status,
    "sync_legal_status_records": sync.sync_legal_status_records,
}
