"""Fixed rules of the election: region codes, contests, winners and seats.

All defaults live in one frozen object, ``ElectionRules``, so a caller can
run the same operators for another election by passing different rules.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 20 valid region codes, in their official order: 17 regions with a map
# feature, NIR (a region with no map feature), then the two absentee voting
# modes, OAV (overseas) and LAV (local absentee).
REGION_CODES: tuple[str, ...] = (
    "REGION I",
    "REGION II",
    "REGION III",
    "REGION IV-A",
    "REGION IV-B",
    "REGION V",
    "REGION VI",
    "REGION VII",
    "REGION VIII",
    "REGION IX",
    "REGION X",
    "REGION XI",
    "REGION XII",
    "REGION XIII",
    "NATIONAL CAPITAL REGION",
    "CORDILLERA ADMINISTRATIVE REGION",
    "BARMM",
    "NIR",
    "OAV",
    "LAV",
)

# Region codes that stand for voting modes rather than places.
OVERSEAS = "OAV"
LOCAL_ABSENTEE = "LAV"
ABSENTEE_MODES: tuple[str, ...] = (OVERSEAS, LOCAL_ABSENTEE)

# Codes left out of regional maps: the two absentee modes and NIR.
UNMAPPED_REGIONS: tuple[str, ...] = ("OAV", "LAV", "NIR")

# Abbreviations of the two region names that are too long for charts.
REGION_ABBREVIATIONS: dict[str, str] = {
    "CORDILLERA ADMINISTRATIVE REGION": "CAR",
    "NATIONAL CAPITAL REGION": "NCR",
}

# The two national contests and their names in the long results.
SENATOR = "Senator"
PARTY_LIST = "Party List"
NATIONAL_CONTESTS: tuple[str, ...] = (SENATOR, PARTY_LIST)

# Cleaned spelling of the wide metadata columns whose names join several words.
CLEAN_HEADERS: dict[str, str] = {
    "machineId": "MACHINE_ID",
    "registeredVoters": "REGISTERED_VOTERS",
    "actualVoters": "ACTUAL_VOTERS",
    "validBallot": "VALID_BALLOT",
    "overVotes": "OVER_VOTES",
    "underVotes": "UNDER_VOTES",
    "validVotes": "VALID_VOTES",
    "obtainedVotes": "OBTAINED_VOTES",
}

# Metadata columns of the wide returns, in their stored order; every other
# column of a wide table is a vote column.
WIDE_METADATA: tuple[str, ...] = (
    "region",
    "province",
    "municipality",
    "barangay",
    "machineId",
    "registeredVoters",
    "actualVoters",
    "validBallot",
    "overVotes",
    "underVotes",
    "validVotes",
    "obtainedVotes",
)

# Ballot measures checked for negatives in the wide returns.
WIDE_MEASURES: tuple[str, ...] = (
    "registeredVoters",
    "actualVoters",
    "validBallot",
    "overVotes",
    "underVotes",
    "validVotes",
    "obtainedVotes",
)

# Count columns checked for negatives in the long results.
LONG_MEASURES: tuple[str, ...] = ("Votes", "Total_Votes", "Total_Voters")

# Party-list seats by rank: ranks up to 3 get 3 seats, up to 6 get 2, up to
# 54 get 1, the rest none (63 seats in all).
SEAT_TIERS: tuple[tuple[int, int], ...] = ((3, 3), (6, 2), (54, 1))

SENATE_WINNERS = 12


@dataclass(frozen=True)
class ElectionRules:
    """Parameters of one election; the defaults describe the 2025 midterms."""

    region_codes: tuple[str, ...] = REGION_CODES
    absentee_modes: tuple[str, ...] = ABSENTEE_MODES
    unmapped_regions: tuple[str, ...] = UNMAPPED_REGIONS
    national_contests: tuple[str, ...] = NATIONAL_CONTESTS
    wide_metadata: tuple[str, ...] = WIDE_METADATA
    senate_winners: int = SENATE_WINNERS
    seat_tiers: tuple[tuple[int, int], ...] = SEAT_TIERS

    @property
    def max_seats(self) -> int:
        """Seats given in all when every tier is filled."""
        total, previous = 0, 0
        for last_rank, seats in self.seat_tiers:
            total += (last_rank - previous) * seats
            previous = last_rank
        return total


DEFAULT_RULES = ElectionRules()
