"""Jobs that validate incoming loads and update stored tables with late-arriving facts."""
