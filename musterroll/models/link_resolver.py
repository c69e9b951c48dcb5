"""Train a classifier to choose among a person's competing identifiers at a site.

The identity job drops all competing links. When the stored identity table still contains exactly
one of them, that link is the positive example. Features come only from the association log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from musterroll.functions.records import INSERT, is_valid_identifier
from musterroll.functions.times import seconds_between
from musterroll.models import classifier
from musterroll.operators.ambiguity import find_shared_keys
from musterroll.operators.joins import found_in, join_on, flag_key_exists
from musterroll.operators.reuse import enable_shuffle_reuse
from musterroll.plans.identity import SiteMapping
from musterroll.plans.links import (
    IDENTIFIER_SITE_KEY,
    LINK_KEY,
    PERSON_SITE_KEY,
    link_states,
)
from musterroll.sources.scratch import ScratchFolder, materialize

_LONG_GAP_SECONDS = 90 * 86_400


def _find_competing_links(log_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return current links that share a person and site, with link and identifier history stats."""
    states = scratch.save(
        link_states(
            log_df.dropna(subset=LINK_KEY),
            F.min("modified_at").alias("first_modified"),
            bool_or(col("op_code") == INSERT).alias("was_inserted"),
            bool_or(col("edipi") == col("site_identifier")).alias("is_own_edipi"),
        )
    )
    current = states.filter("is_current")
    competing = enable_shuffle_reuse(
        found_in(current, find_shared_keys(current, PERSON_SITE_KEY), PERSON_SITE_KEY)
    )
    identifier_stats = (
        found_in(states, competing, IDENTIFIER_SITE_KEY)
        .groupBy(*IDENTIFIER_SITE_KEY)
        .agg(
            count("*").alias("holders"),
            count_if("is_current").alias("current_holders"),
            F.min("first_modified").alias("first_held"),
        )
    )
    return scratch.save(join_on(competing, identifier_stats, IDENTIFIER_SITE_KEY))


def _is_plausible() -> Column:
    """Check that the identifier is well formed and was not linked to another person first."""
    identifier = col("site_identifier")
    is_well_formed = identifier.rlike(r"\A[0-9]{1,18}\z") & is_valid_identifier(
        identifier
    )
    return is_well_formed & col("first_modified").eqNullSafe(col("first_held"))


def _with_group_stats(links: DataFrame) -> DataFrame:
    """Add the timestamp bounds and plausible link count of each link's person-site group."""
    group_stats = links.groupBy(*PERSON_SITE_KEY).agg(
        F.min("first_modified").alias("earliest_start"),
        F.max("first_modified").alias("latest_start"),
        F.max(when(_is_plausible(), col("first_modified"))).alias(
            "latest_plausible_start"
        ),
        F.max("last_modified").alias("latest_change"),
        count_if(_is_plausible()).alias("plausible_links"),
    )
    return join_on(links, group_stats, PERSON_SITE_KEY)


def _build_features() -> classifier.Features:
    start = col("first_modified")
    last_modified = col("last_modified")
    earliest_start = col("earliest_start")
    latest_start = col("latest_start")
    has_long_gap = seconds_between(earliest_start, latest_start) > _LONG_GAP_SECONDS
    return {
        "plausible": _is_plausible(),
        "only_plausible": _is_plausible() & (col("plausible_links") == 1),
        "none_plausible": col("plausible_links") == 0,
        "newest_plausible": _is_plausible() & (start == col("latest_plausible_start")),
        "started_last": start == latest_start,
        "started_long_before": has_long_gap & (start == earliest_start),
        "started_long_after": has_long_gap & (start == latest_start),
        "changed_last": last_modified == col("latest_change"),
        "changed_since_start": last_modified > start,
        "ever_shared": col("holders") > 1,
        "still_shared": col("current_holders") > 1,
        "widely_shared": col("holders") > 3,
        "was_inserted": col("was_inserted"),
        "is_own_edipi": col("is_own_edipi"),
    }


def _label_links(
    links: DataFrame, identities: DataFrame, sites: SiteMapping
) -> DataFrame:
    """Flag links found in the identity table as ``is_right``; keep groups with exactly one match."""
    link_structs = (
        struct(
            lit(site).cast("long").alias("site_sid"),
            col(column).alias("site_identifier"),
        )
        for column, site in sites.items()
    )
    stored_links = identities.select("icn", inline(array(*link_structs)))
    flagged_df = enable_shuffle_reuse(
        flag_key_exists(links, stored_links, LINK_KEY, "is_right")
    )
    groups = flagged_df.groupBy(*PERSON_SITE_KEY).agg(
        (count_if("is_right") == 1).alias("labelled")
    )
    return found_in(flagged_df, groups.filter("labelled"), PERSON_SITE_KEY)


def resolve_links(
    log_df: DataFrame,
    identities: DataFrame,
    sites: SiteMapping,
    held_out: Column,
    model_path: str,
) -> DataFrame:
    """Return each competing link with its ``score``, flagging the best per group as ``chosen``.

    The model is trained on persons who are not ``held_out``, saved to ``model_path`` (which must
    not already exist) and reloaded for scoring. Ties are broken by the smallest identifier.
    """
    with ScratchFolder(log_df.sparkSession, "link-scores") as scratch:
        links = _find_competing_links(
            log_df.filter(col("site_sid").isin(*sites.values())), scratch
        )
        links = _with_group_stats(links).withColumn("held_out", held_out)

        train_df = _label_links(links.filter(~col("held_out")), identities, sites)
        classifier.train(train_df, _build_features(), col("is_right"), model_path)
        score = classifier.predict_probability(_build_features(), model_path).alias(
            "score"
        )
        scored_df = materialize(
            links.select(*LINK_KEY, "held_out", score), "link-scores"
        )

    best_identifier = min_by(
        "site_identifier", struct(-col("score"), "site_identifier")
    )
    best_links = scored_df.groupBy(*PERSON_SITE_KEY).agg(
        best_identifier.alias("site_identifier")
    )
    return flag_key_exists(scored_df, best_links, LINK_KEY, "chosen")
