"""The job portals the engine knows how to read.

Each portal has a detail format ('nested' JSON keyed by advert id, or 'flat'
JSON with Latvian field names), a listing format and URL templates for the
outside fetcher. The website text must equal the registered source's website
exactly.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Portal:
    website: str
    detail_format: str  # 'nested' or 'flat'
    listing_format: str  # 'categorised' (one body per scan) or 'paged' (pages of page_size)
    detail_url: str  # format string with {token} (nested only) and {web_id}
    file_url: str | None = None  # format string with {file_id}
    page_size: int = 100


PORTAL_A = Portal(
    website="jobs-alpha.example",
    detail_format="nested",
    listing_format="categorised",
    detail_url="https://jobs-alpha.example/_next/data/{token}/lv/vacancy/{web_id}/a/a.json?params={web_id}",
    file_url="https://jobs-alpha.example/api/v1/files-service/{file_id}",
)
PORTAL_B = Portal(
    website="vakances-beta.example",
    detail_format="flat",
    listing_format="paged",
    detail_url="https://vakances-beta.example/data/pub_vakance/{web_id}",
)
PORTALS = {p.website: p for p in (PORTAL_A, PORTAL_B)}

# The listing category that marks IT adverts on the categorised portal.
IT_CATEGORY = 10
