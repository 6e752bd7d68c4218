"""Multi-step jobs with side effects: the extract refresh and the board build."""
