"""Writers: report folders, day-labelled folders, a day-partitioned store and JDBC tables."""
