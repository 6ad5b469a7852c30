"""The user and track sides of the interaction matrix, and their column names."""

from typing import NamedTuple


class Side(NamedTuple):
    """The name, id column and integer index column of one side of the matrix."""

    name: str
    id: str
    code: str

    @property
    def opposite(self) -> "Side":
        return TRACK if self == USER else USER


USER = Side("user", "user_id", "user_id_index")
TRACK = Side("track", "track_id", "track_id_index")
SIDES = (USER, TRACK)

PAIR = [USER.id, TRACK.id]
