"""Fixed values of the reservation domain.

These are the status names, level names and outcome messages the booking
service uses; jobs compare and emit them exactly, case-sensitively.
"""

from __future__ import annotations

# Booking lifecycle statuses.
APPROVED = "Approved"
PENDING = "Pending"
REJECTED = "Rejected"
CANCELLED = "Cancelled"
EXPIRED = "Expired"
BOOKING_STATUSES = (PENDING, APPROVED, REJECTED, CANCELLED, EXPIRED)

# Booking approval statuses, and the legacy spellings mapped onto them on load.
WAITING_FOR_APPROVAL = "Waiting for Approval"
NOT_APPROVED = "Not Approved"
APPROVAL_STATUSES = (WAITING_FOR_APPROVAL, APPROVED, NOT_APPROVED)
LEGACY_APPROVAL_STATUSES = {PENDING: WAITING_FOR_APPROVAL, REJECTED: NOT_APPROVED}

# Access levels, lowest first.
ACCESS_LEVELS = ("Read", "Write", "Delete")

# Position names that carry extra rights.
ADMIN = "Admin"
MANAGER = "Manager"

# Room type that sends new bookings to the approval queue.
VIP = "VIP"

# Outcome messages of booking admission, in the order the checks run.
MISSING_FIELDS = "Missing required fields"
END_BEFORE_START = "End time must be after start time"
IN_THE_PAST = "Cannot book in the past"
SLOT_TAKEN = "Selected time slot is not available"
ROOM_NOT_FOUND = "Room not found"
ROOM_UNAVAILABLE = "Selected room is not available"
BOOKING_FAILED = "Failed to create booking"
BOOKING_CREATED = "Booking created successfully"

# Outcome messages of check-in validation, in the order the checks run.
ACCESS_INPUT_REQUIRED = "Booking ID and secret number are required"
INVALID_SECRET = "Invalid secret number"
NOT_APPROVED_BOOKING = "Booking is not approved"
OUTSIDE_WINDOW = "Access attempt outside booking time window"
ACCESS_RECORDED = "Access recorded successfully"

# Outcome messages of deletions.
EMPLOYEE_HAS_BOOKINGS = "Cannot delete employee with existing bookings"
EMPLOYEE_DELETE_FAILED = "Failed to delete employee"
EMPLOYEE_DELETED = "Employee deleted successfully"
DEPARTMENT_HAS_EMPLOYEES = "Cannot delete department with existing employees"
DEPARTMENT_DELETED = "Department deleted successfully"
POSITION_HAS_EMPLOYEES = "Cannot delete position with existing employees"
POSITION_DELETED = "Position deleted successfully"
ROOM_HAS_ACTIVE_BOOKINGS = "Cannot delete room with active bookings"
ROOM_DELETED = "Room deleted successfully"

# Outcome of audit events that lack an action or a user.
LOG_FIELDS_REQUIRED = "Action and userId are required"

# Lock-out policy: reason text of automatic locks, filled with the count.
AUTO_LOCK_REASON = "Automatically locked due to %d unused bookings in 30 days"

# Outcome messages of cancellations, in the order the checks run.
CANCEL_REASON_REQUIRED = "Cancellation reason is required"
BOOKING_NOT_FOUND = "Booking not found"
CANNOT_CANCEL = "Cannot cancel booking in current status"
CANCEL_UNAUTHORIZED = "Unauthorized to cancel this booking"
BOOKING_CANCELLED = "Booking cancelled successfully"

# Outcome messages of approval decisions, in the order the checks run.
APPROVE_UNAUTHORIZED = "Unauthorized to approve bookings"
DECISION_REQUIRED = "Approval decision and reason are required"
ONLY_PENDING = "Can only approve pending bookings"
BOOKING_APPROVED = "Booking approved successfully"
BOOKING_REJECTED = "Booking rejected successfully"

# Outcome messages of master-data changes.
ROOM_CREATED = "Room created successfully"
ROOM_CREATE_FAILED = "Failed to create room"
ROOM_UPDATED = "Room updated successfully"
ROOM_UPDATE_FAILED = "Failed to update room"
EMAIL_OR_USERNAME_TAKEN = "Email or username already exists"
EMPLOYEE_CREATE_FAILED = "Failed to create employee"
EMPLOYEE_CREATED = "Employee created successfully"
EMPLOYEE_NOT_FOUND = "Employee not found"
EMPLOYEE_UPDATE_FAILED = "Failed to update employee"
EMPLOYEE_UPDATED = "Employee updated successfully"
DEPARTMENT_NAME_REQUIRED = "Department name is required"
DEPARTMENT_NAME_TAKEN = "Department name already exists"
DEPARTMENT_NOT_FOUND = "Department not found"
DEPARTMENT_CREATED = "Department created successfully"
DEPARTMENT_UPDATED = "Department updated successfully"
DEPARTMENT_UPDATE_FAILED = "Failed to update department"
POSITION_NAME_TAKEN = "Position name already exists"
POSITION_NOT_FOUND = "Position not found"
POSITION_CREATED = "Position created successfully"
POSITION_UPDATED = "Position updated successfully"
POSITION_SAVE_FAILED = "Failed to create position"
POSITION_UPDATE_FAILED = "Failed to update position"
INVALID_PERMISSIONS = "Invalid permissions format"
PERMISSIONS_UPDATED = "Permissions updated successfully"
PERMISSIONS_UPDATE_FAILED = "Failed to update permissions"
ACTION_LOGGED = "Action logged successfully"
LOCK_REASON_REQUIRED = "Lock reason is required"
LOCK_FAILED = "Failed to lock employee"
LOCKED = "Employee locked successfully"
