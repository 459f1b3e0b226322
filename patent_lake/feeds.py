"""The nine search feeds, the detail endpoints and the warehouse layout.

Each feed pages through ``/api/patent/<endpoint>/expression`` of the remote
search API from a stored date cursor. Feeds differ only in their endpoint, the
record field that drives the cursor and whether their documents carry images
(and, for the main feed, create work rows), so one sync function serves all.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    task_name: str
    endpoint: str
    cursor_field: str
    has_images: bool = False
    creates_work_rows: bool = False
    exact_search: bool = False

    @property
    def path(self) -> str:
        return f"/api/patent/{self.endpoint}/expression"


# Feed name, endpoint name and cursor field of each feed, as the cursor table
# and the search API name them.
FEEDS: tuple[Feed, ...] = (
    Feed("sync.patent_search", "search", "ad", has_images=True, creates_work_rows=True, exact_search=True),
    Feed("sync.transfer_search", "transferSearch", "ad", has_images=True),
    Feed("sync.transfer_record_search", "transferRecordSearch", "ilsad"),
    Feed("sync.pledge_search", "pledgeSearch", "ad", has_images=True),
    Feed("sync.pledge_record_search", "pledgeRecordSearch", "ppedd"),
    Feed("sync.permit_search", "permitSearch", "ad", has_images=True),
    Feed("sync.permit_record_search", "permitRecordSearch", "crdd"),
    Feed("sync.law_status_search", "lawStatusSearch", "ad", has_images=True),
    Feed("sync.law_status_record_search", "lawStatusRecordSearch", "ilsad"),
)
FEEDS_BY_NAME = {f.task_name: f for f in FEEDS}
MAIN_FEED = FEEDS_BY_NAME["sync.patent_search"]
IMAGE_FEEDS = tuple(f.task_name for f in FEEDS if f.has_images)

# Search API paging: records per page, and the most records one run fetches.
PAGE_ROW = 50
RUN_CAP_RECORDS = 10_000

# Detail endpoints, keyed by the name stored in the answers table.
DETAIL_ENDPOINTS = {
    "catalog": "/api/patent/detail/catalog",
    "law": "/api/patent/detail/law",
}

# Image tasks name their key and image fields like this.
IMAGE_KEY_FIELD = "pid"
IMAGE_URL_FIELD = "IMGO"
# Error text logged for a missing or malformed image address ("invalid image
# address").
INVALID_IMAGE_URL = "非法的图片地址"

# The seventy warehouse columns, in table order; key (pid, pno).
ODS_COLUMNS: tuple[str, ...] = (
    "pid", "pno", "tic", "tie", "tio", "ano", "ad", "pd", "pk", "apo", "ape", "apc", "ipc", "lc", "vu",
    "abso", "abse", "absc", "IMGTITLE", "IMGNAME", "lssc", "lsscn", "pdt", "debec", "debeo", "debee",
    "IMGO", "pdfexist", "ans", "pns", "sfpns", "imglisttitle", "imglistname", "inc", "ine", "ino",
    "agc", "age", "ago", "asc", "ase", "aso", "exc", "exe", "exo", "crc", "cre", "cro", "cri", "tcc",
    "pcc", "ppc", "pinc", "plic", "depc", "pct", "ap1ado", "apac", "as1ado", "rd", "aspo", "asp1ado",
    "aspac", "cln", "lsbcn", "highpat", "citnto", "awgdo", "awto", "awyo",
)
ODS_KEY = ("pid", "pno")

# What each warehouse column holds, stored as the column comment.
ODS_COMMENTS = {
    "pid": "patent id", "pno": "original document number",
    "tic": "title, Chinese", "tie": "title, English", "tio": "title, original",
    "ano": "application number", "ad": "application date", "pd": "publication date", "pk": "document kind",
    "apo": "applicant, original", "ape": "applicant, English", "apc": "applicant, Chinese",
    "ipc": "IPC classes joined by ';'", "lc": "Locarno class", "vu": "patent strength",
    "abso": "abstract, original", "abse": "abstract, English", "absc": "abstract, Chinese",
    "IMGTITLE": "thumbnail", "IMGNAME": "thumbnail name",
    "lssc": "current rights status code", "lsscn": "current rights status, Chinese",
    "pdt": "patent type: 1 invention, 2 utility model, 3 design",
    "debec": "brief description, Chinese", "debeo": "brief description, original",
    "debee": "brief description, English",
    "IMGO": "original image URL", "pdfexist": "whether a PDF exists",
    "ans": "standard application number", "pns": "standard publication number",
    "sfpns": "representative document number",
    "imglisttitle": "thumbnail list", "imglistname": "thumbnail list names",
    "inc": "inventor, Chinese", "ine": "inventor, English", "ino": "inventor, original",
    "agc": "agent, Chinese", "age": "agent, English", "ago": "agent, original",
    "asc": "patentee, Chinese", "ase": "patentee, English", "aso": "patentee, original",
    "exc": "examiner, Chinese", "exe": "examiner, English", "exo": "examiner, original",
    "crc": "agency, Chinese", "cre": "agency, English", "cro": "agency, original", "cri": "agency code",
    "tcc": "count of transfers", "pcc": "count of licences", "ppc": "count of pledges",
    "pinc": "count of invalidations", "plic": "count of lawsuits",
    "depc": "description page count", "pct": "PCT",
    "ap1ado": "applicant address", "apac": "applicant region", "as1ado": "patentee address", "rd": "lapse date",
    "aspo": "current holder", "asp1ado": "current holder address", "aspac": "current holder region",
    "cln": "claim count", "lsbcn": "second-level legal status", "highpat": "high-value marker",
    "citnto": "emerging industry", "awgdo": "award level", "awto": "award name", "awyo": "award edition",
}
# Buckets of the keyed warehouse table, hashed on pid.
ODS_BUCKETS = 4
