"""The classifier's label taxonomy: families first, followed by the categories that group them."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from samplekin.session import collect_bounded

FAMILY_COUNT = 20
# Label sets are compared and shuffled as a bitmask that must fit in one bigint.
MAX_LABELS = 63


@dataclass(frozen=True)
class Taxonomy:
    """Label names and category codes, indexed by label code (the label's position in the model output)."""

    names: tuple[str, ...]
    categories: tuple[int | None, ...]
    family_count: int = FAMILY_COUNT

    def __post_init__(self) -> None:
        if not 0 < len(self.names) <= MAX_LABELS:
            raise ValueError(
                f"a taxonomy has 1 to {MAX_LABELS} labels, not {len(self.names)}"
            )

    def __len__(self) -> int:
        return len(self.names)

    @property
    def families(self) -> tuple[str, ...]:
        return self.names[: self.family_count]

    @classmethod
    def of(
        cls, labels: Iterable[tuple[str, int | None]], family_count: int = FAMILY_COUNT
    ) -> "Taxonomy":
        """Build a taxonomy from ``(name, category code)`` pairs ordered by label code."""
        pairs = list(labels)
        return cls(
            tuple(name for name, _ in pairs),
            tuple(code for _, code in pairs),
            family_count,
        )

    @classmethod
    def from_table(cls, df: DataFrame, family_count: int = FAMILY_COUNT) -> "Taxonomy":
        """Build a taxonomy from a DataFrame with columns ``label_name, label_code, category_code``."""
        rows = sorted(
            collect_bounded(df, MAX_LABELS, "the taxonomy"), key=lambda r: r.label_code
        )
        if [row.label_code for row in rows] != list(range(len(rows))):
            raise ValueError("label codes must count from 0 without gaps or repeats")
        return cls.of(
            ((row.label_name, row.category_code) for row in rows), family_count
        )


# Built-in taxonomy for deployments without their own taxonomy table: twenty well-known malware
# families with their category codes, followed by the nine categories (codes 20 to 28).
STANDARD_TAXONOMY = Taxonomy.of(
    [
        ("CryptoRansom", None),
        ("apt1", None),
        ("athena_variant", 20),
        ("betabot", 21),
        ("blackshades", 22),
        ("citadel_krebs", 23),
        ("darkcomet", 22),
        ("darkddoser", None),
        ("dirtjumper", 25),
        ("expiro", 26),
        ("gamarue", 27),
        ("ghostheart2", None),
        ("locker", None),
        ("machbot", 28),
        ("mediyes", None),
        ("nitol", 22),
        ("pushdo", 28),
        ("shylock", 22),
        ("simda", 28),
        ("yoyoddos2", 28),
        ("CIA Malware", None),
        ("Hijacker", None),
        ("Trojan", None),
        ("Zeus offshoot", None),
        ("Password stealing tool", None),
        ("DDoS Bot", None),
        ("Virus", None),
        ("Worm", None),
        ("Botnet", None),
    ]
)
