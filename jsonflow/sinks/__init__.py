"""Writers: the stored valid table, quarantines, alerts, console previews and exports."""
