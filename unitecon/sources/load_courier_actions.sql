SELECT courier_id, order_id, action, time FROM courier_actions
