-- Unordered pairs of overlapping Approved bookings of one room.
SELECT a.room_id, a.booking_id AS booking_id_a, b.booking_id AS booking_id_b,
       timezone('UTC', greatest(a.start_time, b.start_time)) AS overlap_start,
       timezone('UTC', least(a.end_time, b.end_time)) AS overlap_end
FROM bookings a JOIN bookings b
  ON a.room_id = b.room_id AND a.booking_id < b.booking_id
 AND a.start_time < b.end_time AND b.start_time < a.end_time
WHERE a.booking_status = 'Approved' AND b.booking_status = 'Approved'
  AND a.start_time < a.end_time AND b.start_time < b.end_time
