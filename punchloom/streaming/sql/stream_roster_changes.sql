-- uses: merge_roster_changes
SELECT * FROM merge_roster_changes
