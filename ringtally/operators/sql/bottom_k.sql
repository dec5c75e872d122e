SELECT report_id, board, position, row_pos, agent, fresh_bookings, cells FROM boards WHERE board = 'bottom'
