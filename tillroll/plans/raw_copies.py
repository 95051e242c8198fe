"""Publish raw tables that are safe to share with analysts: the masked feeds and the quarantine table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillroll.operators.cleaning import DEFAULT_RULES, CleaningRules, mask_contacts
from tillroll.operators.feeds import by_source, union_feeds
from tillroll.quality.cleaning_effects import rejected_rows
from tillroll.quality.validation import ValidationError, count_unmasked_contacts
from tillroll.sources.tables import StoredTable

MASKED_TABLE = "masked_feeds"
QUARANTINE_TABLE = "quarantine"


def publish_masked_feeds(feeds: Mapping[str, DataFrame], output_dir: str) -> DataFrame:
    """Publish all raw rows with email and phone masked, verifying that every staged row is masked before committing."""
    masked = mask_contacts(by_source(union_feeds(feeds)))
    table = StoredTable(masked.sparkSession, output_dir, MASKED_TABLE)
    staged = table.stage(masked)
    unmasked_counts = count_unmasked_contacts(table.read(staged)).first()
    if any(unmasked_counts):
        raise ValidationError(
            f"The stored copy has readable contacts: {unmasked_counts}"
        )
    table.commit(staged)
    return table.read(staged)


def publish_quarantine(
    feeds: Mapping[str, DataFrame],
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the raw rows that curation drops, each with its rejection reason."""
    rejected = rejected_rows(union_feeds(feeds), rules)
    return StoredTable(rejected.sparkSession, output_dir, QUARANTINE_TABLE).replace(
        rejected
    )
