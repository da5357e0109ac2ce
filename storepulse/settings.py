"""Business defaults and collection run settings."""

from dataclasses import dataclass

SEED_APP_ID = "com.example.quillmoth"
MAX_HITS = 40
MAX_REVIEWS_PER_APP = 1000
LEADERBOARD_SIZE = 10
LOW_RATING_MAX = 2
HIGH_RATING_MIN = 4
ANONYMOUS_USER_NAME = "A store user"


@dataclass(frozen=True)
class CollectionSettings:
    """Scope and limits of a collection run.

    Attributes:
        max_hits: maximum number of results to consider per search.
        seed_app_id: an app to collect even if no search returned it, or ``None``.
        max_reviews_per_app: keep only the first N reviews per app, or ``None`` for no limit.
        only_app_id: collect only this app and ignore searches.
        by_phrase: use only the latest search for each phrase, instead of all searches.
        phrase: use only the latest search for this phrase, ignoring case and surrounding spaces.
    """

    max_hits: int = MAX_HITS
    seed_app_id: str | None = SEED_APP_ID
    max_reviews_per_app: int | None = MAX_REVIEWS_PER_APP
    only_app_id: str | None = None
    by_phrase: bool = False
    phrase: str | None = None

    def __post_init__(self) -> None:
        if self.only_app_id is not None and self.uses_phrases:
            raise ValueError("collect either one app or by search phrase")
        if self.max_hits < 0:
            raise ValueError(f"max_hits must not be negative, got {self.max_hits}")
        if self.max_reviews_per_app is not None and self.max_reviews_per_app < 0:
            raise ValueError(
                f"max_reviews_per_app must not be negative, got {self.max_reviews_per_app}"
            )

    @property
    def uses_phrases(self) -> bool:
        """Whether only the latest search per phrase is used."""
        return self.by_phrase or self.phrase is not None

    @classmethod
    def single_app(cls, app_id: str = SEED_APP_ID) -> "CollectionSettings":
        """Return settings that collect a single app with no review cap."""
        return cls(only_app_id=app_id, max_reviews_per_app=None)
