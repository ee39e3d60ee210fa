"""Erasure of user data from stored tables."""

from pyspark.sql import DataFrame

from adtrail.operators.activity import filter_not_null
from adtrail.operators.joins import lookup_join
from adtrail.sources.scratch import materialize
from adtrail.sources.tables import Table


class IncompleteErasure(RuntimeError):
    """The users were removed from the tables, but ``folders`` not written by this run may still contain their rows."""

    def __init__(self, folders: list[str]):
        super().__init__(
            "\n".join(
                [
                    "delete these folders, which are no longer read, and erase again:",
                    *folders,
                ]
            )
        )
        self.folders = folders


def erase_users(users: DataFrame, *tables: Table) -> None:
    """Rewrite each table without the rows of the given ``user_id``s. IDs match exactly; rows with a null ID are kept.

    Tables with no matching user aren't rewritten, so an interrupted run can be completed by rerunning it.

    On success no file of a table contains an erased row, and retired folders written in this run are deleted. This
    library never deletes folders from earlier runs, so :class:`IncompleteErasure` is raised until the tables'
    owner has removed them.
    """
    user_ids = materialize(
        filter_not_null(users, "user_id").select("user_id").distinct()
    )
    undeleted_folders = []
    for table in tables:
        snapshot = table.snapshot()
        df = table.read(snapshot)
        if not df.select("user_id").distinct().join(user_ids, "user_id").isEmpty():
            table.replace(lookup_join(df, user_ids, ["user_id"], "left_anti"), snapshot)
        undeleted_folders += table.discard_retired()
    if undeleted_folders:
        raise IncompleteErasure(undeleted_folders)
