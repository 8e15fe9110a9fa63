"""Column and action names shared across the library."""

ACCOUNT = "actor_account_id"
ACTION = "logname_en"

SIGN_IN = "SignIn"
LEAVE = "LeaveWorld"
DIE = "Die"
ITEM_UPGRADE = "ResultOfTransform"
SOLO_DUEL = "DuelEnd(PC)"
TEAM_DUEL = "DuelEnd(Team)"

# Result codes of duels and item upgrades.
GOOD_RESULT = 1
BAD_RESULT = 2
