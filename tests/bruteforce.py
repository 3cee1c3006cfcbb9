"""A plain sequential loader, the ground truth for the set-based key resolution.

It walks loads one after another, exactly as the status rules read: each load sees the
keys stored before it, the first remaining copy of a key in a load is tried, and parents
added by earlier loads count.
"""


def sequential_statuses(rows, stored, parents, unit_of, row_order, fk_columns):
    """rows: dicts with id, pre_status, verdict, limit_column and the fk columns.

    stored: set of stored ids; parents: {fk_column: set of ids available at start};
    unit_of(row) -> sortable unit key; row_order(row) -> sortable order within the unit.
    Returns {row index: status}. Parent sets are not extended here.
    """
    stored = set(stored)
    status = {}
    units = sorted({unit_of(r) for r in rows})
    for unit in units:
        members = sorted([i for i, r in enumerate(rows) if unit_of(r) == unit], key=lambda i: row_order(rows[i]))
        seen = set()
        inserted_now = set()
        for i in members:
            r = rows[i]
            if r["pre_status"]:
                status[i] = r["pre_status"]
            elif r["verdict"]:
                status[i] = "file_refused"
            elif r["id"] in stored:
                status[i] = "duplicate_existing"
            elif r["id"] in seen:
                status[i] = "duplicate_infile"
            else:
                seen.add(r["id"])
                if r["limit_column"]:
                    status[i] = "over_limit"
                elif any(r[c] not in parents[c] for c in fk_columns):
                    status[i] = "rejected_fk"
                else:
                    status[i] = "inserted"
                    inserted_now.add(r["id"])
        stored |= inserted_now
    return status
