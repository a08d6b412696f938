"""Default parameters of the analyses.

Every analysis takes these as keyword defaults and accepts other values.
"""

from __future__ import annotations

# Formats shown on their own in the overall totals; everything else, null
# included, goes to the OTHER bucket.
MAIN_TYPES: tuple[str, ...] = (
    "BOOK", "AUDIOBOOK", "SOUNDDISC", "SONG", "VIDEODISC", "EBOOK", "VIDEOCASS", "MAGAZINE",
)
MAIN_OTHER = "OTHER"

# Formats followed in the trend analyses (no MAGAZINE); the rest is "Other".
TREND_TYPES: tuple[str, ...] = (
    "BOOK", "VIDEODISC", "EBOOK", "AUDIOBOOK", "SOUNDDISC", "VIDEOCASS", "SONG",
)
TREND_OTHER = "Other"

# Display labels of format codes; a code without a label is shown as itself.
LABELS: dict[str, str] = {
    "BOOK": "Book",
    "EBOOK": "E-Book",
    "AUDIOBOOK": "Audiobook",
    "VIDEODISC": "DVD",
    "SOUNDDISC": "CD",
    "VIDEOCASS": "VHS",
    "SONG": "Song",
    "MAGAZINE": "Magazine",
    "Other": "Other",
}

# English month names, January first.
MONTH_NAMES: tuple[str, ...] = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Inclusive year range of the trend analyses.
YEARS: tuple[int, int] = (2005, 2025)

# Smallest share of a period total that a format needs to be shown.
MIN_SHARE = 0.001

# Holiday titles followed by the seasonality analyses, and their formats.
HOLIDAY_PHRASES: tuple[str, ...] = (
    "A Charlie Brown Christmas",
    "It's the Great Pumpkin, Charlie Brown",
)
TITLE_TYPES: tuple[str, ...] = ("BOOK", "VIDEODISC")

# Placeholder titles: exact values and prefixes (case-sensitive, untrimmed).
PLACEHOLDER_EXACT: tuple[str, ...] = ("<Unknown Title>",)
PLACEHOLDER_PREFIXES: tuple[str, ...] = ("Uncataloged",)

# Format whose count range and top titles the basic statistics report.
PROFILE_MATERIAL = "BOOK"
TOP_K = 5
