"""Reports on the booking system: bookings, their status history and their referrals."""
