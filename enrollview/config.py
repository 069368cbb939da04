"""Settings that decide what the reports compute.

Everything the dashboard hard-codes lives in one frozen object so a caller can
change the cutover, the operator's own mail domain, the top-k sizes or the
reporting day without touching any query.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Texts that the export tooling writes for "no value". A field equal to one of
# these (exactly, before trimming) is read as null. These are the default
# missing-value tokens of the pandas CSV reader, empty string included.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Export headers (as the report tool writes them) and the raw column each maps
# onto. The account-status header `status` is moved out of the way so that it
# cannot collide with the enrollment status.
EXPORT_HEADERS: tuple[tuple[str, str], ...] = (
    ("Username", "username"),
    ("Email", "email"),
    ("First Name", "first_name"),
    ("Last Name", "last_name"),
    ("Branch Name", "branch_name"),
    ("company_name", "company_name"),
    ("job_title", "job_title"),
    ("sfdc_user_type", "sfdc_user_type"),
    ("status", "account_status"),
    ("User Last Access Date", "user_last_access"),
    ("Course title", "course_title"),
    ("Enrollment Date", "enrollment_date"),
    ("Completion Date", "completion_date"),
    ("Course Last Access Date", "course_last_access"),
    ("Course Enrollment Status", "enrollment_status"),
    ("Final Score", "final_score"),
    ("Course Progress (%)", "progress_pct"),
    ("Training Material Access from Mobile App", "mobile_access"),
)

RAW_COLUMNS: tuple[str, ...] = tuple(column for _, column in EXPORT_HEADERS)

# Headers without which an export cannot feed any report.
REQUIRED_HEADERS: tuple[str, ...] = ("Username", "Email", "Course title", "Enrollment Date")

# Segments and look-back windows, in display order.
SEGMENTS: tuple[str, ...] = ("all", "active", "legacy")
WINDOWS: tuple[tuple[str, int | None], ...] = (("all", None), ("last24", 730), ("last90", 90))


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of every report.

    cutover: platform migration instant; learners whose latest access is
        strictly later are ``active``.
    internal_domain: mail domain of the operator's own staff.
    as_of: reporting day of the period comparison; ``None`` means the
        session's current date.
    """

    cutover: dt.datetime = dt.datetime(2024, 5, 12, 0, 0, 0)
    internal_domain: str = "corp.example"
    as_of: dt.date | None = None
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    department_fallback: str = "Internal"
    title_unspecified: str = "Not Specified"
    title_other: str = "Other"
    top_courses_ext: int = 10
    top_courses_int: int = 10
    top_courses_all: int = 12
    top_companies_ext: int = 15
    top_users: int = 10
    zero_progress_courses: int = 12
    zero_progress_dates: int = 10
    bulk_threshold: int = 5
    leaderboard_size: int = 10
    rate_min_enrollments: int = 15
    intensity_min_users: int = 5
    concentration_top: int = 5
    recent_days: int = 90
    recent_fallback_cutoff: dt.datetime = dt.datetime(2000, 1, 1)
    windows: tuple[tuple[str, int | None], ...] = field(default=WINDOWS)

    @property
    def cutover_day(self) -> dt.date:
        return self.cutover.date()


DEFAULT_CONFIG = ReportConfig()
