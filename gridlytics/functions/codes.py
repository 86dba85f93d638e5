"""Integer codes of the business tables, counted from 0."""

# Pile status.
PILE_IDLE, PILE_IN_USE, PILE_FAULT = 0, 1, 2
# User status.
USER_NORMAL, USER_FROZEN = 0, 1
# Order status.
ORDER_CHARGING, ORDER_FINISHED, ORDER_WAITING, ORDER_CANCELLED, ORDER_ABNORMAL = 0, 1, 2, 3, 4
# Finish type.
FINISH_USER, FINISH_TARGET, FINISH_BALANCE, FINISH_TIMEOUT, FINISH_ADMIN, FINISH_FAULT = 0, 1, 2, 3, 4, 5
FINISH_NAMES = ["user", "target", "balance", "timeout", "admin", "fault"]
# Target type.
TARGET_NONE, TARGET_ENERGY, TARGET_AMOUNT, TARGET_MINUTES = 0, 1, 2, 3
# Reservation type and status.
RES_QUEUE, RES_APPOINTMENT = 0, 1
RES_ACTIVE, RES_ASSIGNED, RES_CANCELLED, RES_EXPIRED, RES_FULFILLED = 0, 1, 2, 3, 4
