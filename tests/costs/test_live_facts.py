from punchloom.sources.tables import Tables
from punchloom.streaming.shifts import LiveShiftFacts
from tests.costs.meters import STAFF_TABLES, get_query_plan, make_punches_at
from tests.support import make_table_df, make_tables, collect_tuples


def test_counts_roster_once_and_aggregates_partial_results_after_shuffle(
    spark, tmp_path
):
    tables = make_tables(spark, **STAFF_TABLES | {"roster": STAFF_TABLES["roster"] * 2})
    LiveShiftFacts(spark, str(tmp_path), tables).prepare()

    tables_without_roster = Tables.from_frames(
        employees=tables.employees, shift_policies=tables.shift_policies
    )
    live_facts = LiveShiftFacts(spark, str(tmp_path), tables_without_roster)
    live_facts.update(
        make_table_df(spark, "punches", make_punches_at("06-02 09:00", "7")), 0
    )
    assert dict(collect_tuples(live_facts.read().groupBy("punch_count").count())) == {
        0: 299,
        2: 1,
    }
    assert "Aggregate" not in get_query_plan(live_facts.read()).partition("Exchange")[2]
