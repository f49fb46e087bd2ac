"""Identity and sort keys for documents, including those with a null or duplicate ``doc_id``.

Documents are ordered by ``doc_id`` with nulls last, using a hash of the text to break ties. Rows with the same id and
text are treated as the same document.
"""

from pyspark.sql import DataFrame

from paysieve.functions.columns import aliased_columns
from paysieve.llm.tasks import VALID_TEXT, select_id_and_text

IDENTITY_COLUMNS = {
    "id_order": f"coalesce(CAST(doc_id AS BIGINT), {2**63 - 1})",
    "variant": f"xxhash64(coalesce({VALID_TEXT}, ''))",
}


def with_identity_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and add ``IDENTITY_COLUMNS``."""
    return select_id_and_text(docs).select("*", *aliased_columns(**IDENTITY_COLUMNS))


def filter_by_identity(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each matching key in ``identities``."""
    deduped = docs.select(
        *aliased_columns(**IDENTITY_COLUMNS, whole_row="struct(*)")
    ).dropDuplicates([*IDENTITY_COLUMNS])
    return deduped.join(identities, [*IDENTITY_COLUMNS], "semi").select("whole_row.*")
