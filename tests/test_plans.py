"""Multi-step jobs: the front-page snapshot and its refresh rule, the nightly
load's restart, and the incremental load against the nightly one."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from hirelake.plans import front_page
from tests.compare import assert_same

POST_KEY = ["jobpost_id", "company_id", "title", "salary", "deadline_dtm", "address_upper", "address_lower",
            "stack_ids", "keyword_codes"]


def _scratch(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp"), "out")


def _rows(df, cols=POST_KEY):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect())


def test_front_page_matches_sql(spark, sf001, duck):
    assert_same(front_page.front_page_snapshot(spark, sf001), duck, front_page.FRONT_PAGE_TOP_TWELVE_SQL)
